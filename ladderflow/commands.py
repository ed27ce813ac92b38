"""CLI commands. Each resolves paths and names into the objects its job needs, then runs the job.

``topic`` is ``kafka://host:port`` or a folder. ``model`` is the path to a saved model or to a
Parquet table of linear models. Streaming commands process the available data and stop, unless
``every`` sets a trigger interval such as ``"10 seconds"``.
"""

import json
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.times import message_clock, wall_clock
from ladderflow.jobs import compaction, end_to_end, maintain, prepare, serve
from ladderflow.jobs import train as training
from ladderflow.jobs.dashboard import write_dashboard_report
from ladderflow.jobs.load import load_messages
from ladderflow.jobs.provision import provision_mirror
from ladderflow.jobs.publish import publish_observations
from ladderflow.models.evaluation import load_model_weights
from ladderflow.models.registry import LatestModel, ModelRegistry, load_model
from ladderflow.models.splitting import TRAIN_FRACTION
from ladderflow.operators import profiling
from ladderflow.operators.cleaning import build_cleaning_report
from ladderflow.operators.frames import select_required
from ladderflow.operators.harmonize import HEADER_MAP, CsvFiles
from ladderflow.plans.catalog import get_all_plans
from ladderflow.reports.audits import count_table_rows
from ladderflow.reports.monitoring import summarize_by_model_version
from ladderflow.reports.view_definitions import build_warehouse_views
from ladderflow.schema import COUNTRIES, FACTS, TABLE_SCHEMAS, RAW, TABLE_ID_COLUMNS
from ladderflow.sources.csv_files import read_lines
from ladderflow.sources.database import DATE_PARTS, Database, FolderDatabase
from ladderflow.sources.exports import list_export_folders, is_export
from ladderflow.sources.files import SharedPath
from ladderflow.sources.store import TableStore
from ladderflow.sources.tables import replay_table, get_table_path
from ladderflow.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    StartPosition,
    open_topic,
)
from ladderflow.sources.warehouse import Warehouse, register_views
from ladderflow.streaming import aggregates
from ladderflow.streaming.consumer import consume_topic
from ladderflow.streaming.dead_letters import read_dead_letters, route_messages
from ladderflow.streaming.live_tables import LiveTable
from ladderflow.streaming.queries import await_termination
from ladderflow.streaming.unmatched import read_unmatched, start_unmatched_events_stream
from ladderflow.streaming.yearly_files import (
    GrowingDataset,
    retrain_on_new_files,
    start_yearly_files_stream,
)

_CLOCKS = {"wall": wall_clock, "message": message_clock}


def profile(
    spark: SparkSession,
    aspect: Literal["schemas", "quality", "cleaning"],
    paths: Sequence[str],
) -> DataFrame:
    """Profile CSV files: report their schemas, their data quality, or what cleaning would drop."""
    lines_df = read_lines(spark, *paths)
    if aspect == "cleaning":
        return build_cleaning_report(CsvFiles.yearly(lines_df))
    return (profiling.file_schemas if aspect == "schemas" else profiling.file_quality)(
        CsvFiles(lines_df)
    )


def export(
    spark: SparkSession, columns: Literal["core", "all"], source: str, output: str
) -> DataFrame:
    """Export the uncleaned yearly files with either the four core columns or the union of all columns."""
    return (
        prepare.export_core_columns if columns == "core" else prepare.export_wide_union
    )(spark, source, output)


def unify(
    spark: SparkSession, source: str, output: str, *, header_map: str | None = None
) -> DataFrame:
    """Clean and merge the yearly files into one dataset. --header-map is a JSON file mapping headers to columns."""
    return prepare.unify_files(
        spark, source, output, _read_json_mapping(spark, header_map) or HEADER_MAP
    )


def train(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    kind: Literal["random_forest", "linear"] = "random_forest",
    fraction: float = TRAIN_FRACTION,
    header_map: str | None = None,
) -> DataFrame:
    """Train a model on the yearly files and save "dataset", "model" and "metrics" under the output folder."""
    outputs = training.TrainingOutputs.under(output)
    return training.train_model(
        spark,
        source,
        outputs,
        kind,
        fraction,
        _read_json_mapping(spark, header_map) or HEADER_MAP,
    )


def select_model(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Compare a linear model with random forests of several depths and save the best model."""
    return training.select_model(spark, source, model)


def refit(spark: SparkSession, warehouse: str, model: str) -> DataFrame:
    """Fit a robust linear regression on all stored facts and save the model."""
    return training.refit_robust_model(Warehouse(spark, warehouse).table(FACTS), model)


def publish(
    spark: SparkSession,
    topic: str,
    *,
    curated: Sequence[str] = (),
    yearly_files: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
) -> None:
    """Publish the first existing curated file as JSON messages, falling back to the yearly files."""
    publish_observations(spark, open_topic(topic, topic_name), curated, yearly_files)


def bootstrap(
    spark: SparkSession,
    warehouse: str,
    *,
    adopt: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create the warehouse if it does not exist, either empty or cloned from a folder of Parquet tables.

    Its views are stored with the warehouse and, with --database, registered in the session catalog.
    """
    target = Warehouse(spark, warehouse)
    if adopt and not target.latest_version():
        for table in TABLE_ID_COLUMNS:
            select_required(
                spark.read.parquet(get_table_path(adopt, table)),
                list(TABLE_SCHEMAS[table]),
                table,
            )
        target.clone_from(adopt)
    serve.apply_schema(target, database)
    return count_table_rows(target.tables())


def consume(
    spark: SparkSession,
    topic: str,
    model: str,
    warehouse: str,
    *,
    topic_name: str = DEFAULT_TOPIC,
    start: StartPosition = "latest",
    every: str | None = None,
    clock: Literal["wall", "message"] = "wall",
    follow_model: bool = False,
    feed: str | None = None,
) -> DataFrame:
    """Stream the topic into the warehouse: ingest, validate, score and load every message.

    --follow-model switches to each new model version as it is saved. --feed is a folder that receives
    a copy of the new raw events and facts, for use by watch-feed.
    """
    target = Warehouse(spark, warehouse)
    consumer = consume_topic(
        open_topic(topic, topic_name),
        (
            LatestModel(ModelRegistry(spark, model))
            if follow_model
            else load_model(spark, model)
        ),
        target,
        start=start,
        clock=_CLOCKS[clock],
        every=every,
        after_batch=(lambda _loaded: serve.export_feed(target, feed)) if feed else None,
    )
    await_termination(consumer)
    return count_table_rows(target.tables())


def backfill(
    spark: SparkSession, messages: str, model: str, warehouse: str
) -> DataFrame:
    """Load a Parquet table of messages in one batch, using the message timestamps."""
    target = Warehouse(spark, warehouse)
    load_messages(
        target,
        FolderTopic(messages).read(spark),
        load_model(spark, model),
        message_clock,
    )
    return count_table_rows(target.tables())


def populate(
    spark: SparkSession,
    model: str,
    warehouse: str,
    target: str,
    curated: Sequence[str],
    *,
    login: str | None = None,
) -> DataFrame:
    """Truncate the warehouse, reload it from the curated file, and mirror it to the target."""
    mirror_target = serve.open_tables(spark, target, _read_json_mapping(spark, login))
    return end_to_end.populate_dashboard(
        curated, load_model(spark, model), Warehouse(spark, warehouse), mirror_target
    )


def plans(_spark: SparkSession) -> None:
    """List the plans that the report command can run."""
    for name, plan in get_all_plans().items():
        print(f"{name:32}{plan.__doc__.splitlines()[0]}")


def report(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named plan, such as kpi_by_country, on a warehouse or a folder of Parquet tables."""
    plan = get_all_plans().get(name)
    if plan is None:
        raise SystemExit(f"there is no plan {name}; the plans command lists them")
    return plan(spark, data_dir)


def sql(
    spark: SparkSession, source: str, query: str, *, login: str | None = None
) -> DataFrame:
    """Run Spark SQL over the four tables and nine views of a warehouse or database."""
    register_views(
        serve.open_tables(spark, source, _read_json_mapping(spark, login)).tables(),
        build_warehouse_views(),
    )
    return spark.sql(query)


def extracts(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Refresh the six extracts that the dashboard imports."""
    return serve.refresh_extracts(Warehouse(spark, warehouse), output)


def dashboard(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Query the warehouse views as a client and refresh the data for every dashboard visual."""
    return write_dashboard_report(spark, warehouse, output)


def provision(
    spark: SparkSession,
    warehouse: str,
    target: str,
    refusals: str,
    *,
    login: str | None = None,
    column_names: str | None = None,
) -> DataFrame:
    """Provision and reload a SQL client's database (JDBC URL or folder) with key constraints and views.

    --column-names is a JSON file that maps the warehouse's column names to the client's.
    """
    is_jdbc = target.startswith("jdbc:")
    client_db = (
        Database(spark, target, _read_json_mapping(spark, login))
        if is_jdbc
        else FolderDatabase(spark, target)
    )
    column_mapping = (
        _read_json_mapping(spark, column_names) if column_names else DATE_PARTS
    )
    return provision_mirror(
        Warehouse(spark, warehouse), client_db, refusals, column_mapping
    )


def mirror(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    source_login: str | None = None,
    target_login: str | None = None,
) -> DataFrame:
    """Overwrite the target tables with the source tables. Each side is a warehouse or a JDBC URL.

    Each login option is a JSON file of connection properties, such as user and password.
    """
    return serve.refresh_mirror(
        serve.open_tables(spark, source, _read_json_mapping(spark, source_login)),
        serve.open_tables(spark, target, _read_json_mapping(spark, target_login)),
    )


def finish_received(spark: SparkSession, model: str, warehouse: str) -> DataFrame:
    """Finish processing raw events left in RECEIVED status after a crash."""
    return maintain.finish_received(
        Warehouse(spark, warehouse), load_model(spark, model)
    )


def retry_errors(spark: SparkSession, model: str, warehouse: str) -> DataFrame:
    """Retry scoring for events whose prediction failed."""
    return maintain.retry_prediction_errors(
        Warehouse(spark, warehouse), load_model(spark, model)
    )


def models(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare the model versions that have scored the stored facts."""
    return summarize_by_model_version(Warehouse(spark, warehouse))


def remove_replays(spark: SparkSession, warehouse: str) -> DataFrame:
    """Delete duplicate raw events ingested from the same topic position, along with their facts."""
    return maintain.remove_replays(Warehouse(spark, warehouse))


def restore(spark: SparkSession, warehouse: str) -> DataFrame:
    """Repair broken foreign keys and modified values in the facts using their original messages."""
    return maintain.repair_facts(Warehouse(spark, warehouse))


def rescore(spark: SparkSession, model: str, warehouse: str) -> DataFrame:
    """Update all stored facts with the model's predictions."""
    return maintain.rescore_history(
        Warehouse(spark, warehouse), load_model(spark, model)
    )


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact the small data folders written by micro-batches."""
    target = Warehouse(spark, warehouse)
    target.existing()
    compaction.compact(target)


def reset(spark: SparkSession, warehouse: str, *, yes: bool = False) -> None:
    """Truncate the warehouse and reset its ID sequences and the consumer checkpoint. Requires --yes."""
    if not yes:
        raise SystemExit(
            f"this would empty all tables at {warehouse}; add --yes to go ahead"
        )
    Warehouse(spark, warehouse).reset()


def folders(spark: SparkSession, location: str, *, superseded: bool = False) -> None:
    """Print the current data folders of any output, or the superseded ones eligible for cleanup."""
    store = TableStore(spark, location)
    snapshot = store.snapshot()
    if is_export(spark, location):
        print("\n".join(list_export_folders(spark, location, superseded)))
    else:
        print(
            "\n".join(
                store.superseded_folders()
                if superseded
                else snapshot.folders(*snapshot.tables)
            )
        )


def watch_files(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    retrain: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update a cleaned dataset as yearly files arrive, and show the rejected files.

    If --retrain gives a model path, a new random forest is saved there whenever the dataset grows.
    """
    dataset = GrowingDataset(spark, output)
    if retrain:
        retrain_on_new_files(folder, dataset, ModelRegistry(spark, retrain), every)
    else:
        await_termination(start_yearly_files_stream(folder, dataset, every))
    return dataset.refused_files()


def watch_topic(
    spark: SparkSession,
    result: Literal["quality", "trend", "latest-scores", "dead-letters"],
    topic: str,
    output: str,
    *,
    model: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
    every: str | None = None,
) -> DataFrame:
    """Maintain a streaming result from the topic. Every result except "quality" requires --model."""
    if result != "quality" and not model:
        raise SystemExit(f"{result} needs --model")
    messages_df = open_topic(topic, topic_name).stream(spark, "earliest", output)
    match result:
        case "quality":
            await_termination(
                aggregates.track_event_quality(messages_df, output, every)
            )
        case "trend":
            await_termination(
                aggregates.track_prediction_trend(
                    messages_df, load_model(spark, model), output, every
                )
            )
        case "latest-scores":
            await_termination(
                aggregates.track_latest_scores(
                    messages_df, load_model(spark, model), output, every
                )
            )
        case "dead-letters":
            await_termination(
                route_messages(messages_df, load_model(spark, model), output, every)
            )
            return read_dead_letters(spark, output)
    return LiveTable(spark, output).rows()


def watch_feed(
    spark: SparkSession,
    result: Literal["countries", "alerts", "unmatched", "linear-fit"],
    feed: str,
    output: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a streaming result from the consumer's feed. "countries" requires --warehouse for its lookup."""
    if result == "countries" and not warehouse:
        raise SystemExit("countries needs --warehouse")
    facts_df = replay_table(spark, feed, FACTS)
    match result:
        case "countries":
            await_termination(
                aggregates.start_country_summary_stream(facts_df, output, every)
            )
            return aggregates.read_country_summary(
                Warehouse(spark, warehouse).table(COUNTRIES), output
            )
        case "alerts":
            await_termination(aggregates.track_error_alerts(facts_df, output, every))
            return LiveTable(spark, output).rows()
        case "unmatched":
            await_termination(
                start_unmatched_events_stream(
                    replay_table(spark, feed, RAW), facts_df, output, every
                )
            )
            return read_unmatched(spark, output)
        case "linear-fit":
            await_termination(
                aggregates.start_linear_fit_stream(facts_df, output, every)
            )
            return load_model_weights(ModelRegistry(spark, output))


def _read_json_mapping(spark: SparkSession, path: str | None) -> dict[str, str]:
    return json.loads(SharedPath(spark, path).read_text()) if path else {}
