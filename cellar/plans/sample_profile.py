"""Profiles of the delivered lab samples (``wine_samples``).

Reports either take rows as delivered (repeats counted) or the current
version of each sample: its delivery with the greatest ``loaded_at``.  Wide
per-column statistics are computed in one aggregation and then stacked, so
the table is scanned once whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.functions.samples import (
    FEATURES,
    GRADE,
    all_present,
    clean_wine_type,
    complete_features,
    latest_per_sample,
    missing,
    present,
    utc_date,
    utc_month,
)
from cellar.sources.tables import (
    CSV_LINES,
    HOLDOUT_SAMPLES,
    SCORED_SAMPLES,
    WINE_SAMPLES,
    read_table,
)


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WINE_SAMPLES)


def current_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of every sample."""
    return latest_per_sample(_samples(spark, tables_dir))


def _stack(df: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn one wide row (or a few) into one row per struct in ``entries``."""
    return df.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _value(df: DataFrame, name: str) -> Column:
    """Column as double with NaN turned into NULL, so aggregates skip it."""
    c = F.col(name).cast("double")
    return F.when(present(df, name), c)


# ---------------------------------------------------------------- load check


def load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table and whether it is non-empty."""
    names = [WINE_SAMPLES, HOLDOUT_SAMPLES, CSV_LINES, SCORED_SAMPLES]
    counts = None
    for name in names:
        one = read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.withColumn("non_empty", F.col("n_rows") > 0)


LOAD_CHECK_SQL = """
SELECT 'wine_samples' AS table_name, count(*) AS n_rows, count(*) > 0 AS non_empty FROM wine_samples
UNION ALL SELECT 'holdout_samples', count(*), count(*) > 0 FROM holdout_samples
UNION ALL SELECT 'csv_lines', count(*), count(*) > 0 FROM csv_lines
UNION ALL SELECT 'scored_samples', count(*), count(*) > 0 FROM scored_samples
"""


def require_rows(df: DataFrame, what: str) -> None:
    """Fail a training or scoring job whose input is empty."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")


# ----------------------------------------------------------- missing values


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL (plus NaN for floating columns) per column, in one pass."""
    cols = columns or df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_n_rows"), *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    return _stack(
        wide,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing"), F.col("_n_rows").alias("n_rows"))
            for i, c in enumerate(cols)
        ],
    )


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values in every column of the delivered samples."""
    return missing_counts(_samples(spark, tables_dir))


def _missing_profile_sql() -> str:
    cols = [
        ("sample_id", False), ("winery_id", False), ("lot_code", False), ("wine_type", False),
        *[(f, f not in ("free_sulfur_dioxide", "total_sulfur_dioxide")) for f in FEATURES],
        ("quality", False), ("measured_at", False), ("loaded_at", False), ("source_file", False), ("lab_note", False),
    ]
    parts = []
    for name, frac in cols:
        cond = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if frac else "")
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_missing, count(*) AS n_rows "
            "FROM wine_samples"
        )
    return "\nUNION ALL ".join(parts)


MISSING_PROFILE_SQL = _missing_profile_sql()


def missing_filter(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per delivered sample row and tested column whose value is missing."""
    df = _samples(spark, tables_dir)
    cols = columns or [*FEATURES, GRADE]
    flagged = F.array_compact(F.array(*[F.when(missing(df, c), F.lit(c)) for c in cols]))
    return (
        df.where(~all_present(df, cols))
        .select("sample_id", "loaded_at", F.explode(flagged).alias("column_name"))
    )


def _missing_filter_sql() -> str:
    parts = []
    for name in [*FEATURES, GRADE]:
        frac = name not in ("free_sulfur_dioxide", "total_sulfur_dioxide", "quality")
        cond = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if frac else "")
        parts.append(f"SELECT sample_id, loaded_at, '{name}' AS column_name FROM wine_samples WHERE {cond}")
    return "\nUNION ALL ".join(parts)


MISSING_FILTER_SQL = _missing_filter_sql()


def lab_of(source_file: Column) -> Column:
    """Second '/'-separated segment of an export path, NULL when too short."""
    parts = F.split(source_file, "/")
    return F.when(F.size(parts) >= 3, F.element_at(parts, 2))


def missing_profile_by_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value counts of the measurements and grade per producing lab."""
    df = _samples(spark, tables_dir)
    cols = [*FEATURES, GRADE]
    wide = df.groupBy(lab_of(F.col("source_file")).alias("lab")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]
    )
    long = wide.select(
        "lab",
        "_n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("n_missing"))
                            for i, c in enumerate(cols)])).alias("r"),
    )
    return long.select(
        "lab",
        "r.column_name",
        F.col("_n").alias("n_rows"),
        "r.n_missing",
        (F.col("r.n_missing") / F.col("_n")).alias("missing_share"),
    )


def _missing_by_lab_sql() -> str:
    parts = []
    for name in [*FEATURES, GRADE]:
        frac = name not in ("free_sulfur_dioxide", "total_sulfur_dioxide", "quality")
        cond = f'"{name}" IS NULL' + (f' OR isnan("{name}")' if frac else "")
        parts.append(
            f"SELECT lab, '{name}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {cond}) AS n_missing, "
            f"count(*) FILTER (WHERE {cond}) / count(*) AS missing_share FROM l GROUP BY lab"
        )
    return (
        "WITH l AS (SELECT *, CASE WHEN len(string_split(source_file, '/')) >= 3 "
        "THEN string_split(source_file, '/')[2] END AS lab FROM wine_samples)\n" + "\nUNION ALL ".join(parts)
    )


MISSING_PROFILE_BY_LAB_SQL = _missing_by_lab_sql()


# ------------------------------------------------------------ distributions


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current samples per grade (NULL = not yet graded) and their shares."""
    current = current_samples(spark, tables_dir).select(GRADE)
    counts = current.groupBy(GRADE).agg(F.count(F.lit(1)).alias("n_samples"))
    # At most one row per grade, so a window over the whole result is cheap.
    everything = Window.partitionBy()
    return counts.select(
        F.col(GRADE).alias("quality"),
        "n_samples",
        (F.col("n_samples") / F.sum("n_samples").over(everything)).alias("share"),
        F.when(
            F.col(GRADE).isNotNull(),
            F.col("n_samples") / F.sum(F.when(F.col(GRADE).isNotNull(), F.col("n_samples"))).over(everything),
        ).alias("graded_share"),
    )


LATEST_SQL = (
    "(SELECT * FROM wine_samples "
    "QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) = 1)"
)

LABEL_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT quality, count(*) AS n_samples FROM {LATEST_SQL} GROUP BY quality)
SELECT quality, n_samples, n_samples / sum(n_samples) OVER () AS share,
       CASE WHEN quality IS NOT NULL THEN n_samples / sum(n_samples) FILTER (WHERE quality IS NOT NULL) OVER () END
         AS graded_share
FROM c
"""


def _column_stats(df: DataFrame, name: str, prefix: str) -> list[Column]:
    v = _value(df, name)
    return [
        F.count(v).alias(f"{prefix}_n"),
        F.count_if(missing(df, name)).alias(f"{prefix}_miss"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.stddev_samp(v).alias(f"{prefix}_sd"),
        F.min(v).alias(f"{prefix}_min"),
        F.max(v).alias(f"{prefix}_max"),
    ]


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, spread and range of every measurement and the grade."""
    current = current_samples(spark, tables_dir)
    cols = [*FEATURES, GRADE]
    wide = current.agg(*[s for i, c in enumerate(cols) for s in _column_stats(current, c, f"c{i}")])
    return _stack(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}_n").alias("n_values"),
                F.col(f"c{i}_miss").alias("n_missing"),
                F.col(f"c{i}_mean").alias("mean"),
                F.col(f"c{i}_sd").alias("stddev"),
                F.col(f"c{i}_min").alias("min"),
                F.col(f"c{i}_max").alias("max"),
            )
            for i, c in enumerate(cols)
        ],
    )


def _nan_null(name: str, frac: bool) -> str:
    return f'CASE WHEN NOT isnan("{name}") THEN "{name}" END' if frac else f'CAST("{name}" AS DOUBLE)'


def _is_frac(name: str) -> bool:
    return name not in ("free_sulfur_dioxide", "total_sulfur_dioxide", "quality")


FEATURE_SUMMARY_SQL = "WITH cur AS " + LATEST_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({_nan_null(c, _is_frac(c))}) AS n_values, "
    f"count(*) - count({_nan_null(c, _is_frac(c))}) AS n_missing, avg({_nan_null(c, _is_frac(c))}) AS mean, "
    f"stddev_samp({_nan_null(c, _is_frac(c))}) AS stddev, min({_nan_null(c, _is_frac(c))}) AS min, "
    f"max({_nan_null(c, _is_frac(c))}) AS max FROM cur"
    for c in [*FEATURES, GRADE]
)


def feature_summary_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of every measurement within each grade."""
    graded = current_samples(spark, tables_dir).where(F.col(GRADE).isNotNull())
    aggs = []
    for i, c in enumerate(FEATURES):
        v = _value(graded, c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    wide = graded.groupBy(GRADE).agg(*aggs)
    long = wide.select(
        GRADE,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"n{i}").alias("n_values"),
                        F.col(f"m{i}").alias("mean"),
                        F.col(f"s{i}").alias("stddev"),
                    )
                    for i, c in enumerate(FEATURES)
                ]
            )
        ).alias("r"),
    )
    return long.select(F.col(GRADE).alias("quality"), "r.*")


FEATURE_SUMMARY_BY_GRADE_SQL = (
    f"WITH cur AS (SELECT * FROM {LATEST_SQL} WHERE quality IS NOT NULL)\n"
    + "\nUNION ALL ".join(
        f"SELECT quality, '{c}' AS feature, count({_nan_null(c, _is_frac(c))}) AS n_values, "
        f"avg({_nan_null(c, _is_frac(c))}) AS mean, stddev_samp({_nan_null(c, _is_frac(c))}) AS stddev "
        "FROM cur GROUP BY quality"
        for c in FEATURES
    )
)


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurements and the grade.

    Samples are grouped by column, and each group correlates its column with
    all later ones.  A single aggregation of all 66 pairs would make the
    generated code too long for Java to compile.
    """
    cur = current_samples(spark, tables_dir)
    cols = [*FEATURES, GRADE]
    kept = cur.where(all_present(cur, cols)).select(F.array(*[F.col(c).cast("double") for c in cols]).alias("row"))
    each = kept.select("row", F.posexplode("row").alias("i", "value"))
    later = [F.corr("value", F.when(F.col("i") < j, F.get("row", F.lit(j)))).alias(f"r{j}") for j in range(1, len(cols))]
    by_column = each.groupBy("i").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), *later)
    # One row with the results of all columns, also when no sample is complete.
    results = F.collect_list(F.struct("i", F.struct("n", "sd", F.array(*[f"r{j}" for j in range(1, len(cols))]).alias("r"))))
    wide = by_column.agg(F.map_from_entries(results).alias("found"))
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    entries = [
        F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"), F.lit(i).alias("i"), F.lit(j).alias("j"), "found")
        for i, j in pairs
    ]
    a, b = F.col("found")[F.col("i")], F.col("found")[F.col("j")]
    r = F.get(a["r"], F.col("j") - 1)
    constant = (F.coalesce(a["sd"], F.lit(0.0)) == 0) | (F.coalesce(b["sd"], F.lit(0.0)) == 0)
    return _stack(wide, entries).select(
        "column_a", "column_b", F.coalesce(a["n"], F.lit(0)).alias("n_rows"), F.when(~constant & ~F.isnan(r), r).alias("correlation")
    )


def _corr_sql() -> str:
    cols = [*FEATURES, GRADE]
    cond = " AND ".join(
        f'"{c}" IS NOT NULL' + (f' AND NOT isnan("{c}")' if _is_frac(c) else "") for c in cols
    )
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, "
                f'CASE WHEN stddev_samp("{a}") > 0 AND stddev_samp("{b}") > 0 THEN corr("{a}", "{b}") END '
                "AS correlation FROM k"
            )
    return f"WITH k AS (SELECT * FROM {LATEST_SQL} WHERE {cond})\n" + "\nUNION ALL ".join(parts)


FEATURE_CORRELATION_SQL = _corr_sql()


# ----------------------------------------------------- repeats and versions


def _measurement_key() -> list[Column]:
    """The 11 measurements as doubles: integer and double forms compare equal."""
    return [F.col(c).cast("double").alias(c) for c in FEATURES]


def duplicate_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different current samples with identical measurements."""
    cur = complete_features(current_samples(spark, tables_dir))
    groups = cur.groupBy(*_measurement_key()).agg(
        F.min("sample_id").alias("first_sample_id"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count(GRADE).alias("n_graded"),
        F.count_distinct(GRADE).alias("n_grades"),
        F.min(GRADE).alias("min_quality"),
        F.max(GRADE).alias("max_quality"),
    )
    return groups.where("n_samples >= 2").select(
        "first_sample_id", "n_samples", "n_graded", "n_grades", "min_quality", "max_quality"
    )


def _complete_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return " AND ".join(
        f'{p}"{c}" IS NOT NULL' + (f' AND NOT isnan({p}"{c}")' if _is_frac(c) else "") for c in FEATURES
    )


_FEATURE_LIST_SQL = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in FEATURES)

DUPLICATE_MEASUREMENTS_SQL = f"""
SELECT min(sample_id) AS first_sample_id, count(*) AS n_samples, count(quality) AS n_graded,
       count(DISTINCT quality) AS n_grades, min(quality) AS min_quality, max(quality) AS max_quality
FROM {LATEST_SQL} WHERE {_complete_sql()}
GROUP BY {_FEATURE_LIST_SQL}
HAVING count(*) >= 2
"""

# Columns compared between a sample's first and last version.
_AUDITED = [
    "sample_id", "winery_id", "lot_code", "wine_type", *FEATURES, GRADE, "measured_at", "source_file",
]


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples delivered in several versions and the columns their correction changed."""
    df = _samples(spark, tables_dir)
    versions = df.dropDuplicates(["sample_id", "loaded_at"])
    row = F.struct(F.col("loaded_at"), *[F.col(c) for c in _AUDITED])
    per = versions.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(row).alias("first"), F.max(row).alias("last")
    ).where("n_versions >= 2")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"first.{c}").eqNullSafe(F.col(f"last.{c}")), F.lit(c)) for c in _AUDITED])
    )
    return per.select(
        "sample_id",
        "n_versions",
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
        changed.alias("changed_columns"),
    )


def _audit_sql() -> str:
    checks = []
    for c in _AUDITED:
        same = f'(f."{c}" IS NOT DISTINCT FROM l."{c}")'
        if c in FEATURES and _is_frac(c):
            same = f'({same} OR (isnan(f."{c}") AND isnan(l."{c}")))'
        checks.append(f"CASE WHEN NOT {same} THEN '{c}' END")
    return f"""
WITH v AS (SELECT * FROM wine_samples
           QUALIFY row_number() OVER (PARTITION BY sample_id, loaded_at ORDER BY loaded_at) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at) AS up,
             row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) AS down,
             count(*) OVER (PARTITION BY sample_id) AS n_versions FROM v)
SELECT f.sample_id, f.n_versions, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       list_filter([{", ".join(checks)}], lambda x: x IS NOT NULL) AS changed_columns
FROM r f JOIN r l ON f.sample_id = l.sample_id AND f.up = 1 AND l.down = 1
WHERE f.n_versions >= 2
"""


CORRECTION_AUDIT_SQL = _audit_sql()


# ---------------------------------------------------------- arrival times


def late_arrival_report(spark: SparkSession, tables_dir: str, max_delay_hours: float = 48.0) -> DataFrame:
    """Per UTC load day: deliveries, late deliveries and the worst delay."""
    df = _samples(spark, tables_dir)
    delay_h = (F.unix_micros("loaded_at") - F.unix_micros("measured_at")) / F.lit(3_600_000_000.0)
    per_day = df.groupBy(utc_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_h > max_delay_hours).alias("n_late"),
        F.max(delay_h).alias("max_delay_hours"),
        F.min("measured_at").alias("oldest_measured_at"),
    )
    return per_day.select(
        "day", "n_rows", "n_late", (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        "max_delay_hours", "oldest_measured_at",
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day,
                  (epoch_us(loaded_at) - epoch_us(measured_at)) / 3600000000.0 AS h, measured_at
           FROM wine_samples)
SELECT day, count(*) AS n_rows, count(*) FILTER (WHERE h > 48) AS n_late,
       count(*) FILTER (WHERE h > 48) / count(*) AS late_share, max(h) AS max_delay_hours,
       min(measured_at) AS oldest_measured_at
FROM d GROUP BY day
"""


def samples_by_winery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, samples, graded samples and time range per sending winery.

    Rows are first reduced to one per (winery, sample) with partial
    aggregation, so a very large winery costs no more shuffle per row than a
    small one; the sample-level graded flag then joins on sample_id.
    """
    df = _samples(spark, tables_dir)
    per_sample = df.groupBy("winery_id", "sample_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("measured_at").alias("lo"), F.max("measured_at").alias("hi")
    )
    graded = latest_per_sample(df.select("sample_id", "loaded_at", GRADE)).select(
        "sample_id", F.col(GRADE).isNotNull().alias("graded")
    )
    total = df.agg(F.count_distinct("sample_id")).first()[0]
    per_winery = per_sample.join(graded, "sample_id").groupBy("winery_id").agg(
        F.sum("n").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if("graded").alias("n_graded"),
        F.min("lo").alias("first_measured"),
        F.max("hi").alias("last_measured"),
    )
    return per_winery.select(
        "winery_id", "n_deliveries", "n_samples", "n_graded", "first_measured", "last_measured",
        (F.col("n_samples") / F.lit(total)).alias("sample_share"),
    )


SAMPLES_BY_WINERY_SQL = f"""
WITH g AS (SELECT sample_id, quality IS NOT NULL AS graded FROM {LATEST_SQL}),
ws AS (SELECT winery_id, sample_id, count(*) AS n, min(measured_at) AS lo, max(measured_at) AS hi
       FROM wine_samples GROUP BY ALL)
SELECT winery_id, CAST(sum(n) AS BIGINT) AS n_deliveries, count(*) AS n_samples,
       count(*) FILTER (WHERE graded) AS n_graded, min(lo) AS first_measured, max(hi) AS last_measured,
       count(*) / (SELECT count(DISTINCT sample_id) FROM wine_samples) AS sample_share
FROM ws JOIN g USING (sample_id) GROUP BY winery_id
"""


def wine_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current samples per cleaned wine type with the raw spellings seen."""
    cur = current_samples(spark, tables_dir)
    return cur.groupBy(clean_wine_type("wine_type").alias("wine_type")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(GRADE).alias("n_graded"),
        F.avg(GRADE).alias("mean_quality"),
        F.array_sort(F.collect_set("wine_type")).alias("raw_spellings"),
    )


WINE_TYPE_COUNTS_SQL = f"""
WITH c AS (SELECT *, nullif(lower(trim(wine_type, E' \\t\\n\\r')), '') AS t FROM {LATEST_SQL})
SELECT t AS wine_type, count(*) AS n_samples, count(quality) AS n_graded, avg(quality) AS mean_quality,
       coalesce(list_sort(list_distinct(list(wine_type))), []) AS raw_spellings
FROM c GROUP BY t
"""


# ------------------------------------------------------------------- drift


def feature_drift_by_month(spark: SparkSession, tables_dir: str, baseline_year: int = 2024) -> DataFrame:
    """Monthly mean and spread of every measurement against a baseline year."""
    cur = current_samples(spark, tables_dir)
    year = F.year(utc_date("measured_at"))
    monthly_aggs, base_aggs = [], []
    for i, c in enumerate(FEATURES):
        v = _value(cur, c)
        monthly_aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
        bv = F.when(year == baseline_year, v)
        base_aggs += [F.avg(bv).alias(f"b{i}"), F.stddev_samp(bv).alias(f"bs{i}")]
    monthly = cur.groupBy(utc_month("measured_at").alias("month")).agg(*monthly_aggs)
    # The baseline is 22 numbers: fetch them once and use them as literals.
    baseline = cur.agg(*base_aggs).first()
    wide = monthly
    rows = []
    for i, c in enumerate(FEATURES):
        b, s = baseline[f"b{i}"], baseline[f"bs{i}"]
        shift = (F.col(f"m{i}") - F.lit(b)) / F.lit(s) if s else F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(c).alias("feature"),
                F.col("month"),
                F.col(f"n{i}").alias("n_values"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                shift.alias("z_shift"),
            )
        )
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where("n_values > 0")


def _drift_sql() -> str:
    parts = []
    for c in FEATURES:
        v = _nan_null(c, _is_frac(c))
        parts.append(
            f"SELECT '{c}' AS feature, month, count({v}) AS n_values, avg({v}) AS mean, stddev_samp({v}) AS stddev, "
            f"(avg({v}) - any_value(b.b_{c})) / nullif(any_value(b.s_{c}), 0) AS z_shift "
            f"FROM cur, b GROUP BY month HAVING count({v}) > 0"
        )
    base = ", ".join(
        f"avg({_nan_null(c, _is_frac(c))}) AS b_{c}, stddev_samp({_nan_null(c, _is_frac(c))}) AS s_{c}"
        for c in FEATURES
    )
    return (
        f"WITH cur AS (SELECT *, CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS month "
        f"FROM {LATEST_SQL}),\n"
        f"b AS (SELECT {base} FROM cur WHERE year(timezone('UTC', measured_at)) = 2024)\n"
        + "\nUNION ALL ".join(parts)
    )


FEATURE_DRIFT_BY_MONTH_SQL = _drift_sql()


# ------------------------------------------------------ approximate sketches

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# percentile_approx accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def feature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of every measurement over current samples.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    cost is one pass and a tiny shuffle; the rank error is ``1/accuracy``.
    """
    cur = current_samples(spark, tables_dir)
    aggs = []
    for i, c in enumerate(FEATURES):
        v = _value(cur, c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, QUANTILE_PROBS, QUANTILE_ACCURACY).alias(f"q{i}")]
    wide = cur.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(p).alias("p"),
            F.col(f"n{i}").alias("n_values"),
            F.col(f"q{i}")[k].alias("value"),
        )
        for i, c in enumerate(FEATURES)
        for k, p in enumerate(QUANTILE_PROBS)
    ]
    return _stack(wide, rows).where("n_values > 0")


def approx_distinct_measurements(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct measurement vectors per winery."""
    df = complete_features(_samples(spark, tables_dir))
    per = df.groupBy("winery_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct(*_measurement_key()), rsd).alias("_approx"),
    )
    return per.select("winery_id", "n_rows", F.least("_approx", "n_rows").alias("approx_distinct"))


def approx_median_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of every measurement within each grade."""
    graded = current_samples(spark, tables_dir).where(F.col(GRADE).isNotNull())
    aggs = []
    for i, c in enumerate(FEATURES):
        v = _value(graded, c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, 0.5, QUANTILE_ACCURACY).alias(f"q{i}")]
    wide = graded.groupBy(GRADE).agg(*aggs)
    long = wide.select(
        GRADE,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n_values"), F.col(f"q{i}").alias("median"))
                    for i, c in enumerate(FEATURES)
                ]
            )
        ).alias("r"),
    )
    return long.select(F.col(GRADE).alias("quality"), "r.*").where("n_values > 0")


# ---------------------------------------------------- training vs holdout


def holdout_training_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows whose measurements also occur among current training samples.

    The training side is first counted per (measurements, grade), so a
    measurement shared by very many samples is one row per grade in the join.
    """
    cur = complete_features(current_samples(spark, tables_dir))
    train = cur.groupBy(*_measurement_key(), F.col(GRADE).alias("_grade")).agg(F.count(F.lit(1)).alias("_n"))
    hold = read_table(spark, tables_dir, HOLDOUT_SAMPLES).select("holdout_id", GRADE, *_measurement_key())
    j = hold.join(train, FEATURES)
    return j.groupBy("holdout_id").agg(
        F.sum("_n").alias("n_matches"),
        F.coalesce(F.sum(F.when(F.col("_grade") == F.col(GRADE), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_same_grade"),
        F.coalesce(
            F.sum(F.when(F.col("_grade").isNotNull() & (F.col("_grade") != F.col(GRADE)), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("n_other_grade"),
    )


HOLDOUT_TRAINING_OVERLAP_SQL = f"""
WITH t AS (SELECT sample_id, quality AS q, {", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in FEATURES)}
           FROM {LATEST_SQL} WHERE {_complete_sql()})
SELECT h.holdout_id, count(DISTINCT t.sample_id) AS n_matches,
       count(*) FILTER (WHERE t.q = h.quality) AS n_same_grade,
       count(*) FILTER (WHERE t.q IS NOT NULL AND t.q <> h.quality) AS n_other_grade
FROM holdout_samples h JOIN t ON {" AND ".join(f'h."{c}" = t."{c}"' for c in FEATURES)}
GROUP BY h.holdout_id
"""


def _schema_types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


_NUMERIC_INT = {"tinyint", "smallint", "int", "bigint"}
_NUMERIC_FLOAT = {"float", "double"}


def training_holdout_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns and types of the training and validation tables side by side.

    Only the two schemas are read (Parquet footers); no rows are scanned.
    """
    train = _schema_types(_samples(spark, tables_dir))
    hold = _schema_types(read_table(spark, tables_dir, HOLDOUT_SAMPLES))
    rows = []
    for c in [*FEATURES, GRADE]:
        a, b = train.get(c), hold.get(c)
        if a is None or b is None:
            status = "missing"
        elif a == b:
            status = "same"
        elif (a in _NUMERIC_INT | _NUMERIC_FLOAT) and (b in _NUMERIC_INT | _NUMERIC_FLOAT):
            status = "widen"
        else:
            status = "conflict"
        rows.append((c, a, b, status))
    return spark.createDataFrame(rows, "column_name string, train_type string, holdout_type string, status string")
