"""Score the criticality of electrical equipment and run the supporting jobs.

Arguments can also be read from a file, one per line, passed as @FILE. The master, the metastore
and the shared directory (spark.checkpoint.dir) come from the Spark configuration.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from gridtriage import jobs
from gridtriage.functions.months import Month
from gridtriage.history.incremental import SCORES_TABLE, rescore, run_full_scoring
from gridtriage.history.publish import publish_history
from gridtriage.ingest.files import ingest_csv
from gridtriage.operators.snapshots import Sources
from gridtriage.plans import gates
from gridtriage.plans import scoring_run as run
from gridtriage.plans.loads import UnfinishedLoadError
from gridtriage.plans.refresh import backfill_missing_months, refresh_if_new_partitions
from gridtriage.reports.scorecard import publish_scorecard
from gridtriage.session import session_builder
from gridtriage.sources import upkeep
from gridtriage.sources.exports import import_exports
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import NoPartitionError, PartitionedTable, WholeTable

log = logging.getLogger("gridtriage")

# Exit codes. argparse exits with 2 on a usage error.
DONE, FAILED, GATE_CLOSED = 0, 1, 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(args) or DONE
    except (NoPartitionError, UnfinishedLoadError) as error:
        log.error("%s", error)
        return FAILED


def _import(args: Namespace) -> None:
    """import all months of the four exported inputs into partitioned tables"""
    spark = _get_spark()
    import_exports(
        spark, args.exports, run.get_input_tables(spark, args.raw_db, args.refined_db)
    )


def _score(args: Namespace) -> None:
    """run the scoring pipeline on the latest raw snapshots and write the criticality scores"""
    spark = _get_spark()
    databases = (args.raw_db, args.refined_db)
    if args.exports:
        import_exports(
            spark,
            args.exports,
            run.get_input_tables(spark, *databases),
            newest_only=True,
        )
    targets = [target for level in args.levels for target in run.LEVELS[level]]
    outputs = run.run_scoring(
        spark, *databases, args.run_date, targets, args.resume, args.strict
    )
    for target, df in outputs.items():
        print(f"{args.refined_db}.{target.name}: {df.count()} rows")


def _refresh(args: Namespace) -> int:
    """run the level-1 loads if a raw table has more partitions than its level-1 table"""
    results = refresh_if_new_partitions(
        _get_spark(), args.raw_db, args.refined_db, args.run_date
    )
    for result in results:
        print(f"{result.raw_table}: {result.rows_written} rows loaded")
    return _to_exit_code(results[0].gate_open)


def _catch_up(args: Namespace) -> None:
    """backfill every raw month that is missing from level 1"""
    for load in run.LEVEL1_LOADS:
        months = backfill_missing_months(
            _get_spark(), load, args.raw_db, args.refined_db
        )
        loaded_months = ", ".join(f"{year}-{month:02}" for year, month in months)
        print(f"{args.refined_db}.{load.target.name}: {loaded_months or 'up to date'}")


def _scorecard(args: Namespace) -> None:
    """write one worst-case row per piece of equipment"""
    publish_scorecard(_load_sources(args), args.refined_db, args.run_date)


def _history(args: Namespace) -> None:
    """score all historical months and write the validity periods and current scores"""
    publish_history(_load_sources(args), args.refined_db)


def _rescore(args: Namespace) -> None:
    """incrementally update the monthly scores to the latest month, rescoring only what changed"""
    table = WholeTable(_get_spark(), args.refined_db, SCORES_TABLE)
    sources = _load_sources(args)
    if args.full:
        latest_month = max(sources.calendar().ratings, default=None)
        print(f"{table}: {run_full_scoring(table, sources, latest_month).count()} rows")
    else:
        print(f"{table}: {rescore(table, sources).count()} changes")


def _compact(args: Namespace) -> None:
    """compact table partitions that have small files or span multiple directories"""
    table = PartitionedTable(
        _get_spark(), args.database, args.table, PartitionScheme[args.scheme]
    )
    print(
        f"{table}: {len(upkeep.compact(table, args.target_mb << 20))} partitions compacted"
    )


def _archive(args: Namespace) -> None:
    """move a table's old run-date partitions to <table>_archive"""
    table = PartitionedTable(
        _get_spark(), args.database, args.table, PartitionScheme.RUN_DATE
    )
    archive = table.partitioned_companion("archive")
    archived_runs = upkeep.archive_old_runs(
        table, archive, args.run_date, args.keep_days
    )
    print(f"{archive}: {len(archived_runs)} runs added")


def _ingest_csv(args: Namespace) -> None:
    """overwrite one monthly partition of an external Parquet table from CSV files"""
    ingested_df = ingest_csv(
        _get_spark(), args.database, args.table, args.path, *args.month, args.columns
    )
    print(f"{args.database}.{args.table}: {ingested_df.count()} rows")


def _check_file_exists(args: Namespace) -> int:
    """check whether a directory contains a file with the run date in its name"""
    return _to_exit_code(gates.has_new_file(_get_spark(), args.folders, args.run_date))


def _check_table_freshness(args: Namespace) -> int:
    """check whether a table's latest date is within the maximum age"""
    return _to_exit_code(
        gates.has_fresh_rows(
            _get_spark(), args.tables, args.column, args.run_date, args.max_age_days
        )
    )


def _check_new_partitions(args: Namespace) -> int:
    """check whether a source has more partitions than its target"""
    return _to_exit_code(gates.has_new_partition(_get_spark(), args.pair))


def _list_jobs(_args: Namespace) -> None:
    """list the jobs that run on a directory of exports"""
    for name, job in jobs.discover_jobs().items():
        print(f"{name:40}{jobs.get_job_description(job)}")


def _run_job(args: Namespace) -> None:
    """run a job by name and show or write its result"""
    job = jobs.discover_jobs()[args.name]
    cli_options = {
        "run_date": args.run_date,
        "month": args.month,
        "database": args.database,
    }
    options = {
        name: value
        for name, value in cli_options.items()
        if value and jobs.accepts_option(job, name)
    }
    result = job(_get_spark(), args.exports, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _to_exit_code(is_open: bool) -> int:
    print("gate open" if is_open else "gate closed")
    return DONE if is_open else GATE_CLOSED


def _load_sources(args: Namespace) -> Sources:
    return run.read_stored_sources(
        _get_spark(), args.raw_db, args.refined_db, args.strict
    )


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def year_and_month(text: str) -> Month:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def _build_parser() -> ArgumentParser:
    db_options, date_options, strict_options, table_options = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    strict_options.add_argument(
        "--strict",
        action="store_true",
        help="pass over partitions such as year 9999 or month 13",
    )
    table_options.add_argument("--database", required=True)
    table_options.add_argument("--table", required=True)
    db_options.add_argument(
        "--raw-db", required=True, help="database of the two raw feeds"
    )
    db_options.add_argument(
        "--refined-db", required=True, help="database of all other tables"
    )
    date_options.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )

    parser = ArgumentParser(
        "gridtriage", description=__doc__, fromfile_prefix_chars="@"
    )
    add_command = _make_command_adder(parser)

    score = add_command("score", _score, db_options, date_options, strict_options)
    score.add_argument(
        "--levels", type=int, nargs="+", choices=run.LEVELS, default=run.LEVELS
    )
    score.add_argument(
        "--resume", action="store_true", help="skip loads this run has completed"
    )
    score.add_argument(
        "--exports", help="first import the newest snapshots from this folder"
    )

    add_command("import", _import, db_options).add_argument(
        "exports", help="folder of <table>.parquet"
    )
    add_command("refresh", _refresh, db_options, date_options)
    add_command("catch-up", _catch_up, db_options)
    add_command("scorecard", _scorecard, db_options, date_options, strict_options)
    add_command("history", _history, db_options, strict_options)
    add_command("rescore", _rescore, db_options, strict_options).add_argument(
        "--full",
        action="store_true",
        help="rescore all equipment, as after a change of the rules",
    )

    compact = add_command("compact", _compact, table_options)
    compact.add_argument(
        "--scheme", type=str.upper, choices=PartitionScheme.__members__, default="MONTH"
    )
    compact.add_argument(
        "--target-mb", type=int, default=upkeep.TARGET_FILE_BYTES >> 20
    )
    archive = add_command("archive", _archive, table_options, date_options)
    archive.add_argument("--keep-days", type=int, required=True)

    ingest = add_command("ingest-csv", _ingest_csv, table_options)
    ingest.add_argument("path", help="a CSV file, a folder or a pattern")
    ingest.add_argument(
        "--month", type=year_and_month, required=True, help="as in 2022-09"
    )
    ingest.add_argument(
        "--columns", nargs="+", help="default: the table's, or the usual header's"
    )

    gate = add_command(
        "gate", None, help=f"exit with {DONE} if there is new input, else {GATE_CLOSED}"
    )
    add_gate = _make_command_adder(gate)
    add_gate("file", _check_file_exists, date_options).add_argument(
        "folders", nargs="+"
    )
    table_gate = add_gate("table", _check_table_freshness, date_options)
    table_gate.add_argument("tables", nargs="+", help="each as database.table")
    table_gate.add_argument("--column", required=True, help="the tables' date column")
    table_gate.add_argument("--max-age-days", type=int, default=0)
    add_gate("partition", _check_new_partitions).add_argument(
        "--pair", nargs=2, action="append", default=[], metavar=("SOURCE", "TARGET")
    )

    add_command("jobs", _list_jobs)
    job = add_command("job", _run_job, date_options)
    job.add_argument("name", choices=jobs.discover_jobs(), metavar="NAME")
    job.add_argument("exports", help="folder of <table>.parquet")
    job.add_argument(
        "--month", type=year_and_month, help="for jobs that work on one month"
    )
    job.add_argument(
        "--database", help="for jobs that keep a table; default: a scratch database"
    )
    job.add_argument(
        "--output", help="new folder for the result; without it, show the first rows"
    )
    return parser


def _make_command_adder(parser: ArgumentParser) -> Callable[..., ArgumentParser]:
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, *parents: ArgumentParser, help: str = ""
    ) -> ArgumentParser:
        help_text = help or handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    return add_command
