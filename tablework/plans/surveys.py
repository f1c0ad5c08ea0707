"""Survey jobs over cumulative exports.

Every export of a survey repeats the earlier responses and adds new ones. An export is one
``(survey, file_name)``; its date is the ``yyyyMMdd`` token of the file name
(``<survey>_export_<n>_<yyyyMMdd>_<hhmmss>.xlsx``). Within a survey, exports are ordered by
date, then file name. Responses carry no reliable submission date, so jobs date them from the
exports in which their ids appear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.functions.dates import date_token
from tablework.operators.intervals import last_matching_interval
from tablework.sources.tables import read_table
from tablework.session import ensure_checkpoint_dir, run_dir
from tablework.sources.workbooks import read_export_folders, write_workbooks

DATE_TOKEN = 3
"""0-based ``_``-separated token of an export file name holding its date."""


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_exports")


def with_export_date(rows: DataFrame, token: Column | int = DATE_TOKEN) -> DataFrame:
    """Add ``export_date`` (from the file name) and ``rid`` (the id as a whole number)."""
    return rows.withColumns(
        {
            "export_date": date_token("file_name", token),
            "rid": F.col("response_id").cast("bigint"),
        }
    )


def export_catalog(rows: DataFrame, require_ids: bool = True) -> DataFrame:
    """One row per usable export with its order ``k`` within the survey and largest id ``m``.

    Exports without a readable date are skipped, and with ``require_ids`` also those without
    any id. ``is_last`` marks each survey's last usable export.
    """
    exports = rows.groupBy("survey", "file_name", "export_date").agg(F.max("rid").alias("m"))
    exports = exports.where(F.col("export_date").isNotNull())
    if require_ids:
        exports = exports.where(F.col("m").isNotNull())
    w = Window.partitionBy("survey").orderBy("export_date", "file_name")
    last = Window.partitionBy("survey")
    return exports.withColumns(
        {
            "k": F.row_number().over(w),
            "prev_m": F.lag("m").over(w),
            "first_date": F.first("export_date").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "n": F.count("*").over(last),
        }
    ).withColumn("is_last", F.col("k") == F.col("n"))


def _dated_latest_rows(rows: DataFrame, token: Column | int) -> DataFrame:
    """Date every row of each survey's last export from the highest ids of earlier exports.

    All rows start with the first export's date; for every later export ``k``, ids in
    ``[m(k-1) + 1, m(k)]`` take its date, later exports winning. A low id that appears late is
    therefore backdated; null ids keep the first date.
    """
    rows = with_export_date(rows, token)
    catalog = export_catalog(rows)
    last = catalog.where("is_last").select("survey", "file_name", "first_date")
    intervals = catalog.where(F.col("k") >= 2).select(
        "survey", "k", (F.col("prev_m") + 1).alias("lo"), F.col("m").alias("hi"),
        F.col("export_date").alias("v"),
    )
    latest_rows = rows.join(last, ["survey", "file_name"])
    dated = last_matching_interval(latest_rows, intervals, "survey", "rid", "_assigned")
    return dated.select(
        "survey",
        F.col("rid").alias("response_id"),
        F.coalesce("_assigned", "first_date").alias("data_invio"),
        "answers",
    )


def date_latest_export(rows: DataFrame, token: Column | int = DATE_TOKEN) -> DataFrame:
    """Each survey's last export with a date per response and the answers' texts.

    ``token`` is the place of the date in the export names, see :func:`with_export_date`.
    """
    texts = F.transform("answers", lambda a: a["answer"])
    return _dated_latest_rows(rows, token).withColumn("answers", texts)


def unite_answers(rows: DataFrame, family_tokens: dict[str, int]) -> DataFrame:
    """Dated answers of several survey families as one long table, a row per answer.

    ``family_tokens`` maps a text in the survey's name to the place of the date in that family's
    export names; other surveys have it at ``DATE_TOKEN``. All families are dated in one pass.
    """
    token = F.lit(DATE_TOKEN)
    for part, place in family_tokens.items():
        token = F.when(F.col("survey").contains(part), place).otherwise(token)
    return (
        _dated_latest_rows(rows, token)
        .select("survey", "response_id", "data_invio", F.posexplode("answers").alias("_at", "_a"))
        .select("survey", "response_id", "data_invio", (F.col("_at") + 1).alias("question_no"),
                "_a.question", "_a.answer")
    )


def date_survey_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date each response of a survey's latest export from the earlier exports' highest ids."""
    return date_latest_export(_exports(spark, data_dir))


def survey_responses_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated responses per survey and assigned submission date."""
    return (
        date_survey_responses(spark, data_dir)
        .groupBy("survey", "data_invio")
        .agg(F.count("*").alias("responses"))
    )


def _id_exports(rows: DataFrame) -> DataFrame:
    """Per survey and id, the exports holding it, as ordered (date, file) structs."""
    dated = with_export_date(rows).where(
        F.col("export_date").isNotNull() & F.col("rid").isNotNull()
    )
    return dated.select("survey", "rid", F.struct("export_date", "file_name").alias("e"))


def survey_first_seen_dating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date each response of the last export by the first export holding its id."""
    rows = _exports(spark, data_dir)
    catalog = export_catalog(with_export_date(rows), require_ids=False)
    last = catalog.where("is_last").select("survey", "file_name")
    ids = _id_exports(rows)
    first = ids.groupBy("survey", "rid").agg(F.min("e").alias("first"))
    in_last = (
        with_export_date(rows).join(last, ["survey", "file_name"])
        .where(F.col("rid").isNotNull()).select("survey", "rid").distinct()
    )
    return first.join(in_last, ["survey", "rid"], "left_semi").select(
        "survey", F.col("rid").alias("response_id"),
        F.col("first.export_date").alias("first_seen"), F.col("first.file_name").alias("first_file"),
    )


def survey_dropped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids held by an earlier export but missing from the survey's last export."""
    rows = _exports(spark, data_dir)
    catalog = export_catalog(with_export_date(rows), require_ids=False)
    last = catalog.where("is_last").select("survey", "file_name")
    ids = _id_exports(rows)
    latest = ids.groupBy("survey", "rid").agg(F.max("e").alias("last"))
    in_last = (
        with_export_date(rows).join(last, ["survey", "file_name"])
        .where(F.col("rid").isNotNull()).select("survey", "rid")
    )
    return latest.join(in_last, ["survey", "rid"], "left_anti").select(
        "survey", F.col("rid").alias("response_id"),
        F.col("last.export_date").alias("last_seen"), F.col("last.file_name").alias("last_file"),
    )


def survey_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of answers to every question in each survey's last export."""
    rows = with_export_date(_exports(spark, data_dir))
    last = export_catalog(rows).where("is_last").select("survey", "file_name")
    latest = rows.join(last, ["survey", "file_name"])
    sizes = latest.groupBy("survey").agg(F.count("*").alias("_rows"))
    cells = latest.select("survey", F.inline("answers"))
    counts = cells.groupBy("survey", "question", "answer").agg(F.count("*").alias("responses"))
    return counts.join(sizes, "survey").select(
        "survey", "question", "answer", "responses",
        (F.col("responses") / F.col("_rows")).alias("share"),
    )


def validate_exports(rows: DataFrame) -> DataFrame:
    """Per export: readable date, row count, null ids, repeated ids, largest id, validity."""
    rows = with_export_date(rows)
    per_id = (
        rows.where(F.col("rid").isNotNull())
        .groupBy("survey", "file_name", "rid").agg(F.count("*").alias("_n"))
        .groupBy("survey", "file_name")
        .agg(F.count_if(F.col("_n") > 1).alias("duplicate_ids"), F.max("rid").alias("max_id"))
    )
    per_export = rows.groupBy("survey", "file_name", "export_date").agg(
        F.count("*").alias("rows"), F.count_if(F.col("rid").isNull()).alias("null_ids")
    )
    out = per_export.join(per_id, ["survey", "file_name"], "left")
    return out.select(
        "survey", "file_name", "export_date", "rows", "null_ids",
        F.coalesce("duplicate_ids", F.lit(0)).alias("duplicate_ids"), "max_id",
        (F.col("export_date").isNotNull() & F.col("max_id").isNotNull()).alias("valid"),
    )


def survey_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every export before dating; the report's folder ``valid=false`` lists the rejected ones."""
    report = validate_exports(_exports(spark, data_dir))
    path = f"{run_dir(spark, 'survey_export_validation')}/exports"
    report.write.partitionBy("valid").parquet(path)
    return spark.read.schema(report.schema).parquet(path).select(report.columns)


def survey_header(pdf) -> list[str]:
    """Workbook header: id, submission date and ``domanda1..N`` for the survey's questions."""
    width = int(pdf["answers"].map(len).max()) if len(pdf) else 0
    return ["ID_risposta", "Data_invio"] + [f"domanda{i}" for i in range(1, width + 1)]


def export_dated_workbooks(dated: DataFrame, folder: str) -> DataFrame:
    """Write one workbook per survey of dated responses; return rows and dates per survey.

    The dated rows are checkpointed once, so the files and the returned summary come from the
    same rows without dating twice.
    """
    ensure_checkpoint_dir(dated.sparkSession)
    stable = dated.checkpoint(eager=True)
    manifest = write_workbooks(
        stable, "survey", ["response_id", "data_invio", "answers"], survey_header, folder,
        order=["response_id"],
    )
    written = manifest.groupBy(F.col("workbook").alias("survey")).agg(
        F.sum("rows").alias("rows")
    ).checkpoint(eager=True)
    dates = stable.groupBy("survey").agg(
        F.min("data_invio").alias("first_date"), F.max("data_invio").alias("last_date")
    )
    return written.join(dates, "survey").select("survey", "rows", "first_date", "last_date")


def survey_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date every survey's latest export and write one dated workbook per survey."""
    folder = f"{run_dir(spark, 'survey_workbook_export')}/workbooks"
    return export_dated_workbooks(date_survey_responses(spark, data_dir), folder)


def survey_export_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each cumulative export grows: rows, distinct ids and ids no earlier export held.

    Exports with a readable date are numbered per survey in date order (``k``); an id is new in
    the first export that holds it.
    """
    rows = with_export_date(_exports(spark, data_dir))
    catalog = export_catalog(rows, require_ids=False).select("survey", "file_name", "export_date", "k")
    dated = rows.join(catalog, ["survey", "file_name", "export_date"])
    first_k = (
        dated.where(F.col("rid").isNotNull())
        .groupBy("survey", "rid")
        .agg(F.min("k").alias("_first_k"))
    )
    new_ids = first_k.groupBy("survey", F.col("_first_k").alias("k")).agg(
        F.count("*").alias("new_ids")
    )
    sizes = dated.groupBy("survey", "file_name", "export_date", "k").agg(
        F.count("*").alias("rows"), F.count_distinct("rid").alias("ids")
    )
    return sizes.join(new_ids, ["survey", "k"], "left").select(
        "survey", "file_name", "export_date", "k", "rows", "ids",
        F.coalesce("new_ids", F.lit(0)).alias("new_ids"),
    )


def survey_question_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey and question of the latest export: rows, answered rows and their share.

    An answer counts as given when it is not null and not blank. The latest export is the one
    the dating job uses.
    """
    rows = with_export_date(_exports(spark, data_dir))
    last = export_catalog(rows).where("is_last").select("survey", "file_name")
    cells = rows.join(last, ["survey", "file_name"]).select(
        "survey", F.posexplode("answers").alias("position", "a")
    )
    given = F.col("a.answer").isNotNull() & (F.trim(F.col("a.answer")) != "")
    out = cells.groupBy("survey", "position", F.col("a.question").alias("question")).agg(
        F.count("*").alias("rows"), F.count_if(given).alias("answered")
    )
    return out.select(
        "survey", (F.col("position") + 1).alias("question_position"), "question", "rows",
        "answered", (F.col("answered") / F.col("rows")).alias("completion"),
    )


def question_links(latest: DataFrame) -> DataFrame:
    """Cramer's V between the answers to every two questions of a survey that some row answers both.

    A row's answer to a question is its first one. Answers travel as digests, so that long texts aren't sent
    once for every other question.
    """
    questions = F.transform("answers", lambda a: a["question"])
    first = F.filter("answers", lambda a, i: F.array_position("_questions", a["question"]) == i + 1)
    answered = F.array_sort(F.transform(
        F.filter(first, lambda a: a["answer"].isNotNull()),
        lambda a: F.struct(a["question"].alias("question"), F.unhex(F.md5(a["answer"])).alias("answer"))))
    rows = latest.select("survey", "answers", questions.alias("_questions")).select("survey", answered.alias("_a"))
    pairs = F.flatten(F.transform("_a", lambda x, i: F.transform(
        F.slice("_a", i + 2, F.size("_a")), lambda y: F.struct(
            x["question"].alias("question_a"), y["question"].alias("question_b"), x["answer"].alias("a"), y["answer"].alias("b")))))
    both = ["survey", "question_a", "question_b"]
    counts = rows.select("survey", F.inline(pairs)).groupBy(*both, "a", "b").agg(F.count("*").alias("n"))
    with_totals = counts.withColumns({
        "n_a": F.sum("n").over(Window.partitionBy(*both, "a")), "n_b": F.sum("n").over(Window.partitionBy(*both, "b")),
        "responses": F.sum("n").over(Window.partitionBy(*both))})
    expected = F.col("n_a") * F.col("n_b") / F.col("responses")
    links = with_totals.groupBy(*both, "responses").agg(
        F.count_distinct("a").alias("values_a"), F.count_distinct("b").alias("values_b"), F.count("*").alias("_seen"),
        F.sum(expected).alias("_expected"), F.sum((F.col("n") - expected) ** 2 / expected).alias("_seen_chi2"))
    # answers that never met add what was expected of them
    unseen = F.when(F.col("_seen") < F.col("values_a") * F.col("values_b"), F.col("responses") - F.col("_expected")).otherwise(0.0)
    least = F.least("values_a", "values_b")
    strength = F.sqrt((F.col("_seen_chi2") + unseen) / (F.col("responses") * (least - 1)))
    return links.select(*both, "responses", "values_a", "values_b", F.when(least > 1, F.least(strength, F.lit(1.0))).alias("strength"))


def survey_question_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the answers to every two questions of a survey's latest export go together."""
    rows = with_export_date(_exports(spark, data_dir))
    last = export_catalog(rows).where("is_last").select("survey", "file_name")
    return question_links(rows.join(last, ["survey", "file_name"]))


def date_export_folders(
    spark: SparkSession, export_glob: str, out_folder: str, token: int = DATE_TOKEN
) -> DataFrame:
    """From folders of export workbooks to one dated workbook per survey, as Spark jobs.

    Scans every ``<survey>/<export>.xlsx`` matching ``export_glob`` in one pass (each file's
    own header names its questions), dates each survey's latest export from the earlier
    exports' highest ids, and writes one workbook per survey to ``out_folder``. Returns the
    per-survey summary: rows written and the first and last assigned dates.
    """
    exports = read_export_folders(spark, export_glob)
    return export_dated_workbooks(date_latest_export(exports, token), out_folder)
