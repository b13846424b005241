"""DuckDB SQL stating what the row-level and table-level jobs return, over the raw tables
registered as views under their own names. Tests run each statement and compare it with the
Spark job of the same name. Long column lists are built from the table layout by rule."""

from __future__ import annotations

# The 24 skill descriptor columns, d01 to d24.
_D = [f"d{i:02d}" for i in range(1, 25)]
# The 12 per-agent attributes of the snapshot table, in column order.
_ATTRS = ["px", "py", "vx", "vy", "alx", "aly", "spx", "spy", "chx", "chy", "n_near", "n_close"]
# The 2,400 snapshot feature columns: agent 001 to 200, attributes in the order above.
_B = [f"b{a:03d}_{x}" for a in range(1, 201) for x in _ATTRS]

_CRITICAL = "('Crítico', 'Muito Crítico')"


def _nan(c: str) -> str:
    """NaN test: neither finite nor infinite."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def _n_missing(cols: list[str]) -> str:
    """Null or NaN cells among many double columns, as one list filter."""
    return f"len(list_filter([{', '.join(cols)}]::DOUBLE[], lambda x: x IS NULL OR {_nan('x')}))"


def _present(cols: list[str]) -> str:
    return f"{_n_missing(cols)} = 0"


def _split_sql(source: str, id_col: str, label: str, usable: str) -> str:
    """Exact stratified 75/25 split by seeded MD5 rank, as in the split job."""
    return f"""
WITH u AS (SELECT {id_col} AS id, {label} AS label FROM {source} WHERE {usable}),
tot AS (SELECT count(*) AS n, CAST(ceil(0.25 * count(*)) AS BIGINT) AS nt FROM u),
cls AS (SELECT label, count(*) AS nc FROM u GROUP BY label),
q AS (SELECT label, (nc * nt) // n AS base, (nc * nt) % n AS rem, nt FROM cls, tot),
extra AS (SELECT label, base, row_number() OVER (ORDER BY rem DESC, label) AS r,
                 nt - sum(base) OVER () AS left_over FROM q),
quota AS (SELECT label, base + CASE WHEN r <= left_over THEN 1 ELSE 0 END AS quota FROM extra),
ranked AS (SELECT id, label, row_number() OVER (
             PARTITION BY label ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS pos FROM u)
SELECT ranked.id, CAST(ranked.label AS INTEGER) AS label, ranked.pos <= quota.quota AS is_test
FROM ranked JOIN quota USING (label)
"""


SCHOOL_TARGET = f"CASE WHEN performance_band IN {_CRITICAL} THEN 0 ELSE 1 END"
SWARM_LABEL = "CAST(flocking AS INTEGER)"
SCHOOL_USABLE = _present(_D)
_LABELLED = f"flocking IS NOT NULL AND NOT {_nan('flocking')}"
SWARM_USABLE = _LABELLED + " AND " + _present(_B)

BINARIZE_LABEL_SQL = f"""
SELECT record_id, performance_band AS band, {SCHOOL_TARGET} AS target FROM school_scores
"""

DROP_COLUMNS_SQL = f"SELECT record_id, {', '.join(_D)} FROM school_scores"

CAST_LABEL_SQL = f"""
SELECT snapshot_id, {SWARM_LABEL} AS label FROM swarm_snapshots
WHERE {_LABELLED}
"""

TABLE_SHAPE_SQL = """
SELECT 'school_scores' AS "table", (SELECT count(*) FROM school_scores) AS n_rows,
       CAST(count(*) AS INTEGER) AS n_columns, list(column_name ORDER BY ordinal_position) AS column_names
FROM information_schema.columns WHERE table_name = 'school_scores'
UNION ALL
SELECT 'swarm_snapshots', (SELECT count(*) FROM swarm_snapshots),
       CAST(count(*) AS INTEGER), list(column_name ORDER BY ordinal_position)
FROM information_schema.columns WHERE table_name = 'swarm_snapshots'
"""

_SCHOOL_ALL = ["record_id", "municipality", "school_name"] + _D + ["performance_band", "assessed_at", "loaded_at"]
_SCHOOL_TEXT = {"record_id", "municipality", "school_name", "performance_band", "assessed_at", "loaded_at"}
_SWARM_META = ["snapshot_id", "run_id", "step", "captured_at"]


def _cell_missing(c: str, floating: bool) -> str:
    return f"(CASE WHEN {c} IS NULL{' OR ' + _nan(c) if floating else ''} THEN 1 ELSE 0 END)"


MISSING_CELLS_SQL = f"""
SELECT 'school_scores' AS "table", CAST(coalesce(sum({' + '.join(_cell_missing(c, c not in _SCHOOL_TEXT) for c in _SCHOOL_ALL)}), 0) AS BIGINT) AS missing FROM school_scores
UNION ALL
SELECT 'swarm_snapshots', CAST(coalesce(sum({' + '.join(_cell_missing(c, False) for c in _SWARM_META)} + {_n_missing(_B + ['flocking'])}), 0) AS BIGINT) FROM swarm_snapshots
"""

MISSING_BY_COLUMN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(coalesce(sum({_cell_missing(c, c not in _SCHOOL_TEXT)}), 0) AS BIGINT) AS missing FROM school_scores"
    for c in _SCHOOL_ALL
)

_SCHOOL_VALUES = f"""
(UNPIVOT (SELECT {', '.join(_D)} FROM school_scores) ON {', '.join(_D)} INTO NAME feature VALUE value)
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT feature, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM {_SCHOOL_VALUES} WHERE NOT {_nan('value')} GROUP BY feature
"""

FEATURE_VARIANCE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{c}' AS feature, var_samp(CASE WHEN NOT {_nan(c)} THEN {c} END) AS variance FROM school_scores"
    for i, c in enumerate(_D)
)

CLASS_COUNTS_SQL = """
SELECT band, n, CAST(row_number() OVER (ORDER BY n DESC, band COLLATE "binary") AS INTEGER) AS rank
FROM (SELECT performance_band AS band, count(*) AS n FROM school_scores
      WHERE performance_band IS NOT NULL GROUP BY performance_band)
"""

CLASS_SHARES_SQL = f"""
SELECT 'school_scores' AS "table", label, n, n / sum(n) OVER () AS share
FROM (SELECT {SCHOOL_TARGET} AS label, count(*) AS n FROM school_scores GROUP BY 1)
UNION ALL
SELECT 'swarm_snapshots', label, n, n / sum(n) OVER ()
FROM (SELECT {SWARM_LABEL} AS label, count(*) AS n FROM swarm_snapshots
      WHERE {_LABELLED} GROUP BY 1)
"""

STRATIFIED_SPLIT_SQL = _split_sql("school_scores", "record_id", SCHOOL_TARGET, SCHOOL_USABLE)
STRATIFIED_SPLIT_WIDE_SQL = _split_sql("swarm_snapshots", "snapshot_id", SWARM_LABEL, SWARM_USABLE)

BALANCED_WEIGHTS_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
t AS (SELECT label, count(*) AS n FROM s WHERE NOT is_test GROUP BY label)
SELECT label, n, (sum(n) OVER ()) / (count(*) OVER () * n) AS weight FROM t
"""

SPLIT_BALANCE_SQL = f"""
SELECT 'school_scores' AS "table", is_test, count(*) AS n_rows, 24 AS n_features, avg(label) AS positive_rate
FROM ({STRATIFIED_SPLIT_SQL}) GROUP BY is_test
UNION ALL
SELECT 'swarm_snapshots', is_test, count(*), 2400, avg(label)
FROM ({STRATIFIED_SPLIT_WIDE_SQL}) GROUP BY is_test
"""

_TRAIN_SCHOOL = f"""
SELECT s.* FROM school_scores s JOIN ({STRATIFIED_SPLIT_SQL}) p ON s.record_id = p.id WHERE NOT p.is_test
"""

MINMAX_SCALE_SQL = f"""
WITH p AS ({STRATIFIED_SPLIT_SQL}),
st AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in _D)} FROM ({_TRAIN_SCHOOL}))
SELECT p.id, p.is_test, [{', '.join(f'(s.{c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END' for c in _D)}] AS features
FROM p JOIN school_scores s ON s.record_id = p.id, st
"""

RANK_RANDOM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || feature), pos) AS INTEGER) AS rank, pos, feature
FROM (SELECT CAST(i - 1 AS INTEGER) AS pos, 'd' || lpad(CAST(i AS VARCHAR), 2, '0') AS feature FROM range(1, 25) t(i))
"""

_VARIANCE_SCORES = "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{c}' AS feature, CASE WHEN max({c}) > min({c}) THEN var_samp({c}) / ((max({c}) - min({c})) * (max({c}) - min({c}))) ELSE 0.0 END AS score FROM ({_TRAIN_SCHOOL})"
    for i, c in enumerate(_D)
)

RANK_VARIANCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, pos) AS INTEGER) AS rank, CAST(pos AS INTEGER) AS pos, feature, score
FROM ({_VARIANCE_SCORES})
"""

RANKED_SKILLS_SQL = f"""
SELECT r.rank, r.feature AS code, c.skill, c.domain, r.score
FROM ({RANK_VARIANCE_SQL}) r LEFT JOIN descriptor_catalog c ON c.code = r.feature
"""

INGEST_SCHOOL_SCORES_SQL = f"""
SELECT record_id, {', '.join(_D)}, {SCHOOL_TARGET} AS target FROM school_scores
"""

TABLE_SCAN_SQL = INGEST_SCHOOL_SCORES_SQL

TABLE_OVERWRITE_SQL = "SELECT * FROM school_scores"

CSV_SCAN_SQL = """
SELECT * REPLACE (CASE WHEN performance_band = '' THEN NULL ELSE performance_band END AS performance_band)
FROM school_scores
"""

INGEST_SWARM_SNAPSHOTS_SQL = "SELECT * FROM swarm_snapshots"

STREAM_INGEST_SNAPSHOTS_SQL = "SELECT * FROM swarm_snapshots"

STREAM_CLASS_SHARES_SQL = f"""
SELECT label, n, CASE WHEN label IS NOT NULL THEN n / sum(CASE WHEN label IS NOT NULL THEN n END) OVER () END AS share
FROM (SELECT CASE WHEN {_LABELLED} THEN CAST(flocking AS INTEGER) END AS label,
             count(*) AS n FROM swarm_snapshots GROUP BY 1)
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT snapshot_id AS id, [{', '.join(_B)}]::DOUBLE[] AS features, {SWARM_LABEL} AS label
FROM swarm_snapshots WHERE {_LABELLED}
"""

QUARANTINE_INCOMPLETE_ROWS_SQL = f"""
SELECT 'school_scores' AS "table", record_id AS id, 'missing_feature' AS reason,
       CAST({_n_missing(_D)} AS INTEGER) AS n_missing
FROM school_scores WHERE NOT ({SCHOOL_USABLE})
UNION ALL
SELECT 'swarm_snapshots', snapshot_id,
       CASE WHEN NOT ({_LABELLED}) THEN 'missing_label' ELSE 'missing_feature' END,
       CAST({_n_missing(_B)} AS INTEGER)
FROM swarm_snapshots WHERE NOT ({SWARM_USABLE})
"""

EDA_PROFILE_SCHOOL_SCORES_SQL = f"""
SELECT d.*, m.missing FROM ({DESCRIBE_NUMERIC_SQL}) d JOIN ({MISSING_BY_COLUMN_SQL}) m ON m."column" = d.feature
"""

_ATTR_LIST = "[" + ", ".join(f"'{a}'" for a in _ATTRS) + "]"

# 0-based position of a bNNN_attr column among the 2,400 features.
_WIDE_POS = f"CAST((CAST(substr(feature, 2, 3) AS INTEGER) - 1) * 12 + list_position({_ATTR_LIST}, substr(feature, 6)) - 1 AS INTEGER)"

_SWARM_VALUES = f"""
swarm_snapshots UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(_B)}))
"""

FEATURE_VARIANCE_WIDE_SQL = f"""
SELECT {_WIDE_POS} AS pos, feature, var_samp(CASE WHEN NOT {_nan('value')} THEN value END) AS variance
FROM {_SWARM_VALUES} GROUP BY feature
"""

EDA_PROFILE_SWARM_SQL = f"""
SELECT * FROM (
  SELECT feature AS "column", CAST(sum(CASE WHEN value IS NULL OR {_nan('value')} THEN 1 ELSE 0 END) AS BIGINT) AS missing
  FROM {_SWARM_VALUES} GROUP BY feature
  UNION ALL
  SELECT 'flocking', CAST(sum(CASE WHEN flocking IS NULL OR {_nan('flocking')} THEN 1 ELSE 0 END) AS BIGINT) FROM swarm_snapshots
  UNION ALL
  {" UNION ALL ".join(f"SELECT '{c}', CAST(sum(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM swarm_snapshots" for c in _SWARM_META)}
) WHERE missing > 0
"""

SELECT_TOP_FEATURES_SQL = f"""
WITH r AS ({RANK_VARIANCE_SQL}), p AS ({STRATIFIED_SPLIT_SQL}),
v AS (UNPIVOT (SELECT record_id, {', '.join(_D)} FROM school_scores) ON {', '.join(_D)} INTO NAME feature VALUE value)
SELECT p.id, p.is_test, list(v.value ORDER BY r.rank) AS features
FROM p JOIN v ON v.record_id = p.id JOIN r ON r.feature = v.feature AND r.rank <= 5
GROUP BY p.id, p.is_test
"""

# Query name -> statement, for the queries whose result SQL states exactly.
QUERIES = {
    "binarize_label": BINARIZE_LABEL_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "cast_label": CAST_LABEL_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "missing_cells": MISSING_CELLS_SQL,
    "missing_by_column": MISSING_BY_COLUMN_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "feature_variance": FEATURE_VARIANCE_SQL,
    "feature_variance_wide": FEATURE_VARIANCE_WIDE_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "class_shares": CLASS_SHARES_SQL,
    "stratified_split": STRATIFIED_SPLIT_SQL,
    "stratified_split_wide": STRATIFIED_SPLIT_WIDE_SQL,
    "balanced_weights": BALANCED_WEIGHTS_SQL,
    "split_balance": SPLIT_BALANCE_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "rank_random": RANK_RANDOM_SQL,
    "rank_variance": RANK_VARIANCE_SQL,
    "ranked_skills": RANKED_SKILLS_SQL,
    "select_top_features": SELECT_TOP_FEATURES_SQL,
    "stream_ingest_snapshots": STREAM_INGEST_SNAPSHOTS_SQL,
    "stream_class_shares": STREAM_CLASS_SHARES_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "quarantine_incomplete_rows": QUARANTINE_INCOMPLETE_ROWS_SQL,
    "eda_profile_school_scores": EDA_PROFILE_SCHOOL_SCORES_SQL,
    "eda_profile_swarm": EDA_PROFILE_SWARM_SQL,
}
