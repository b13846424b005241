"""Reading raw tables and files, writing and scanning named tables."""
