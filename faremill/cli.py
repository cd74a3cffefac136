"""Prepare cab trips, then tune, train, score and monitor fare models on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import get_args

from faremill.catalog import get_job_summary, summary
from faremill.operators.scoring import with_prediction
from faremill.operators.splitting import SplitKind
from faremill.operators.training import read_fit_history
from faremill.plans.fare_job import JobOptions, run_fare_job, build_run_report
from faremill.plans.stages import MODEL_NAME
from faremill.plans.upkeep import MaintainedTable, apply_delivery, compact_table
from faremill.session import build_session
from faremill.sources.models import ModelStore
from faremill.sources.trip_csv import read_by_header
from faremill.sources.untyped_csv import MAX_COLUMNS, column_summaries, ingest_untyped
from faremill.sources.warehouse import Warehouse
from faremill.spec import TARGET, TRIP_VALUES
from faremill.streaming.live import FlowName, build_live_flow


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("faremill").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faremill", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        style = argparse.ArgumentDefaultsHelpFormatter
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=style
        )
        added.set_defaults(command=run)
        return added

    train = command(_train)
    train.add_argument("path", help="a CSV file of trips, or a folder of them")
    train.add_argument(
        "warehouse", help="the folder for the run's tables and the model"
    )
    train.add_argument(
        "--run-id", help="names the run; give it again to resume a stopped run"
    )
    train.add_argument(
        "--attempt",
        type=int,
        default=1,
        help="recorded with every table that this start completes",
    )
    train.add_argument(
        "--train-fraction", type=float, help="share of the clean trips to train on"
    )
    train.add_argument(
        "--split", choices=get_args(SplitKind), help="how trips are held out"
    )
    train.add_argument("--max-evals", type=int, help="number of tuning trials")
    train.add_argument("--parallelism", type=int, help="trials that run side by side")
    train.add_argument("--epochs", type=int, help="epochs of the final training")
    train.add_argument(
        "--utilisation",
        type=float,
        help="share of a worker's memory for one load of train rows",
    )
    train.add_argument(
        "--worker-memory", type=int, help="bytes of memory of one worker"
    )
    train.add_argument("--model-name", help="the name to save the model under")
    train.add_argument(
        "--seed", type=int, help="decides which settings the search draws"
    )
    train.add_argument(
        "--tuning-batch-size",
        type=int,
        help="rows per step of a trial; None: up to 4096, by the rows",
    )
    train.add_argument(
        "--batch-size",
        type=int,
        help="rows per step of the training; None: up to 32768, by the rows",
    )
    train.add_argument(
        "--wave-width",
        type=int,
        help="loads that train side by side; None: by the number of batches",
    )
    train.add_argument(
        "--local-steps",
        type=int,
        help="most steps that a load takes before states are averaged",
    )
    train.set_defaults(**asdict(JobOptions()))

    ingest = command(_ingest)
    ingest.add_argument(
        "path", help="a CSV file, or a folder tree of them with any headers"
    )
    ingest.add_argument(
        "warehouse", help="the folder for the table and its broken lines"
    )
    ingest.add_argument(
        "--table", default="rides", help="the name to publish the table under"
    )

    predict = command(_predict)
    predict.add_argument(
        "path", help="a CSV file of rides, or a folder of them; no fares are needed"
    )
    predict.add_argument("warehouse", help="the folder that holds the model")
    predict.add_argument(
        "output", help="a new folder for the rows and their predicted_fare, as Parquet"
    )
    predict.add_argument(
        "--model-name",
        default=MODEL_NAME,
        help="the name that the model was saved under",
    )

    release = command(_release)
    release.add_argument("warehouse", help="the folder that holds the model")
    release.add_argument(
        "data_dir",
        help="the folder of the input tables, in which fare_models is a folder or new",
    )
    release.add_argument(
        "--model-name",
        default=MODEL_NAME,
        help="the name that the model was saved under",
    )

    update = command(_update)
    update.add_argument(
        "table", choices=get_args(MaintainedTable), help="the table to bring up to date"
    )
    update.add_argument(
        "data_dir",
        help="the folder that holds the delivery as the table trips or trip_corrections",
    )
    update.add_argument("warehouse", help="the folder of the stored table")

    compact = command(_compact)
    compact.add_argument("table", help="a table that deliveries or a stream append to")
    compact.add_argument("warehouse", help="the folder of the stored table")

    stream = command(_stream)
    stream.add_argument("name", choices=get_args(FlowName), help="the stream to run")
    stream.add_argument(
        "data_dir",
        help="the folder of the growing input tables, with CSV files below exports/",
    )
    stream.add_argument(
        "warehouse", help="the folder for the stream's tables and its checkpoint"
    )
    stream.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '1 minute'",
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )

    job = command(_job)
    job.add_argument(
        "name",
        choices=get_job_summary(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    job.add_argument("data_dir", help="the folder of the input tables")
    job.add_argument(
        "--warehouse", help="the folder for the tables that the job publishes"
    )
    job.add_argument(
        "--save",
        help="write the result to this new folder as Parquet instead of showing its head",
    )

    command(_list)
    return parser


def _train(options: argparse.Namespace) -> None:
    """Clean and split the trips in CSV files, then tune, train and save a model."""
    chosen = JobOptions(
        **{field.name: getattr(options, field.name) for field in fields(JobOptions)}
    )
    warehouse = Warehouse(
        build_session(), options.warehouse, options.run_id, options.attempt
    )
    print(f"Run {warehouse.run_id}")
    result = run_fare_job(warehouse, options.path, chosen)
    build_run_report(warehouse, result).show(vertical=True)
    read_fit_history(warehouse).orderBy("epoch").show(chosen.epochs)
    print(f"Validation RMSE: {result.rmse}")


def _ingest(options: argparse.Namespace) -> None:
    """Load CSV files without a declared schema into one table, inferring its columns and their types."""
    warehouse = Warehouse(build_session(), options.warehouse)
    ingest_untyped(options.path, warehouse, options.table)
    column_summaries(warehouse, options.table).show(MAX_COLUMNS)


def _predict(options: argparse.Namespace) -> None:
    """Add a saved model's fare to every row of CSV files."""
    spark = build_session()
    model = ModelStore(Warehouse(spark, options.warehouse)).load(options.model_name)
    rides = read_by_header(
        spark, options.path, required=[name for name in TRIP_VALUES if name != TARGET]
    )
    with_prediction(rides, model.network).write.parquet(options.output)


def _release(options: argparse.Namespace) -> None:
    """Add a saved model to the input table fare_models, where jobs and streams look for models."""
    model = ModelStore(Warehouse(build_session(), options.warehouse)).release(
        options.model_name, options.data_dir
    )
    print(f"Model {model.model_id}")


def _update(options: argparse.Namespace) -> None:
    """Apply one delivery of trips or corrections to a stored table. Applying it again changes nothing."""
    apply_delivery(
        Warehouse(build_session(), options.warehouse), options.table, options.data_dir
    )


def _compact(options: argparse.Namespace) -> None:
    """Rewrite a growing table as one version, while nothing else writes to it."""
    compact_table(Warehouse(build_session(), options.warehouse), options.table)


def _stream(options: argparse.Namespace) -> None:
    """Run a stream on all files that have arrived since it last ran."""
    warehouse = Warehouse(build_session(), options.warehouse)
    flow = build_live_flow(
        options.name, options.data_dir, warehouse, options.files_per_batch
    )
    if options.every:
        flow.start(processingTime=options.every).awaitTermination()
    else:
        flow.catch_up()


def _job(options: argparse.Namespace) -> None:
    """Run one job on the input tables."""
    job = get_job_summary()[options.name]
    publishes = "out_dir" in inspect.signature(job).parameters
    if options.warehouse and not publishes:
        raise SystemExit(
            f"The job {options.name} publishes no tables; use --save to keep its result."
        )
    destination = {"out_dir": options.warehouse} if publishes else {}
    result = job(build_session(), options.data_dir, **destination)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in get_job_summary().items():
        print(f"{name:30}{summary(job)}")
