"""Command-line interface for running some or all stages of a cycle for one run time."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from spikewatch.errors import SettingsError, SpikewatchError
from spikewatch.functions.times import MINUTE, floor_datetime
from spikewatch.jobs.cycle import Cycle
from spikewatch.operators.batches import batch_names
from spikewatch.session import build_session
from spikewatch.settings import BatchSettings, Stage
from spikewatch.sources.batch_configs import batches_from_folder, batches_from_table
from spikewatch.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Return 0 on success, or 1 if a job rejected its input or a batch failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spikewatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        cycle = Cycle(
            Warehouse(spark, args.warehouse),
            _load_selected_batches(spark, args),
            args.run_time,
            sources={name: spark.read.parquet(path) for name, path in args.source},
            hide_future=args.hide_future,
            seed=args.seed,
            keep_model_versions=args.keep_model_versions,
        )
        cycle.run(args.stages)
    except SpikewatchError as error:
        print(f"spikewatch: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spikewatch", description="Ingest, train, score, alert and notify."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the output tables are kept",
    )
    settings_group = parser.add_mutually_exclusive_group(required=True)
    settings_group.add_argument(
        "--settings", metavar="FOLDER", help="one YAML or JSON file for each batch"
    )
    settings_group.add_argument(
        "--settings-table",
        metavar="PATH",
        help="a Parquet table with one row for each batch",
    )
    parser.add_argument(
        "--batch",
        action="append",
        default=[],
        metavar="NAME",
        help="only this batch; repeatable",
    )
    stages = [stage.value for stage in Stage]
    parser.add_argument(
        "--stages", nargs="+", choices=stages, default=stages, help="only these stages"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=floor_datetime(datetime.now(UTC), MINUTE),
        help="the time that the run stands for, in UTC unless it has an offset; default: now",
    )
    parser.add_argument(
        "--source",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "PATH"),
        help="a Parquet table that metric queries read under this name; repeatable",
    )
    parser.add_argument(
        "--hide-future",
        action="store_true",
        help="ignore points after the run time, for backfills",
    )
    parser.add_argument("--seed", type=int, default=0, help="seed of the forests")
    parser.add_argument(
        "--keep-model-versions",
        type=int,
        metavar="N",
        help="after training, prune all older versions of the models",
    )
    return parser


def _load_selected_batches(
    spark: SparkSession, args: argparse.Namespace
) -> list[BatchSettings]:
    if args.settings:
        batches = batches_from_folder(args.settings)
    else:
        batches = batches_from_table(spark.read.parquet(args.settings_table))
    if unknown_names := sorted(set(args.batch) - set(batch_names(batches))):
        raise SettingsError(f"no usable settings for {unknown_names}")
    return [
        batch
        for batch in batches
        if not args.batch or batch.metric_batch_name in args.batch
    ]
