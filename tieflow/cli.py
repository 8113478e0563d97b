"""Command-line interface: ``python -m tieflow <command> ...``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tieflow.jobs.loading import load_graph, validate_edge_lists
from tieflow.jobs.resumable import ResumableScoring
from tieflow.jobs.scoring import score_each_file, score_edge_lists, score_edges
from tieflow.jobs.stored_blocks import BlockScoreTable, StoredBlocks, store_blocks
from tieflow.jobs.stored_network import StoredNetwork, extend_index, index_edge_lists
from tieflow.jobs.stored_shards import store_shards
from tieflow.operators.network import Network
from tieflow.operators.paths import shortest_path_counts
from tieflow.operators.roots import Roots
from tieflow.operators.twins import twin_classes
from tieflow.session import session_builder
from tieflow.sources.edge_lists import read_lines, read_numbered_lines
from tieflow.sources.files import require_disjoint_paths
from tieflow.sources.score_files import write_edge_scores
from tieflow.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active SparkSession if there is one."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"tieflow {args.command}").getOrCreate()
    )
    require_disjoint_paths(
        spark,
        args.input,
        args.output,
        getattr(args, "quarantine", None),
        getattr(args, "roots_table", None),
    )
    args.run(spark, args)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a folder of edge lists as one graph and write 'src dst score' lines."""
    score_edge_lists(
        spark,
        args.input,
        args.output,
        args.quarantine,
        _resolve_roots(spark, args),
        args.single_file,
    )


def _score_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet table with src and dst columns and write 'src dst score' lines."""
    score_edges(
        spark.read.parquet(args.input),
        args.output,
        _resolve_roots(spark, args),
        args.single_file,
    )


def _score_each(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score each edge list as its own graph into OUTPUT/scores, and list the rejected ones in OUTPUT/rejected."""
    score_each_file(
        read_lines(spark, args.input),
        f"{args.output}/scores",
        f"{args.output}/rejected",
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or continue an exact run over a Parquet edge table, saving its progress and final scores in OUTPUT."""
    job = ResumableScoring(
        Network.simple(spark.read.parquet(args.input)), f"{args.output}/progress"
    )
    if (scores := job.run(args.batches, args.stop_after)) is not None:
        replace_table(scores, f"{args.output}/scores")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a Parquet edge table into OUTPUT/scores, searching only the blocks that differ from the last run's."""
    table = BlockScoreTable(spark, f"{args.output}/blocks")
    table.refresh(Network.simple(spark.read.parquet(args.input)))
    replace_table(table.scores(), f"{args.output}/scores")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a folder of edge lists as the Parquet tables OUTPUT/edges and OUTPUT/vertices."""
    load_graph(spark, args.input, args.output, args.quarantine)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a folder of edge lists, writing the Parquet tables OUTPUT/report and OUTPUT/malformed."""
    report = validate_edge_lists(
        read_numbered_lines(spark, args.input), f"{args.output}/malformed"
    )
    replace_table(report, f"{args.output}/report")


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a folder of edge lists as a bucketed network, which the commands distances, split and shard read."""
    index_edge_lists(spark, args.input, args.output, args.quarantine, args.buckets)


def _extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a network that index wrote together with a further folder of edge lists, parsing only that folder."""
    extend_index(spark, args.stored, args.input, args.output, args.quarantine)


def _twins(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Parquet table that groups the vertices of a stored network which have the same neighbours."""
    replace_table(twin_classes(StoredNetwork(spark, args.input)), args.output)


def _distances(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search a stored network, and write a Parquet table of each root's distances and numbers of shortest paths."""
    replace_table(
        shortest_path_counts(
            StoredNetwork(spark, args.input), _resolve_roots(spark, args)
        ),
        args.output,
    )


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a stored network at its cut vertices, into the Parquet tables OUTPUT/edges and OUTPUT/vertices."""
    store_blocks(StoredNetwork(spark, args.input), args.output)


def _score_blocks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the blocks that split wrote, and write one 'src dst score' line per pair of vertices that has edges."""
    write_edge_scores(StoredBlocks(spark, args.input).scores(*args.sizes), args.output)


def _measure_blocks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a Parquet table of every vertex's exact betweenness, closeness and eccentricity, from what split wrote."""
    replace_table(StoredBlocks(spark, args.input).vertex_measures(), args.output)


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut a stored network into even shards, as the Parquet tables OUTPUT/edges and OUTPUT/routes."""
    store_shards(StoredNetwork(spark, args.input), args.output, args.shards)


def _resolve_roots(spark: SparkSession, args: argparse.Namespace) -> Roots:
    return spark.read.parquet(args.roots_table) if args.roots_table else args.roots


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieflow",
        description="Find the ties that carry a network's shortest paths.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", metavar="INPUT")
        subparser.add_argument("output", metavar="OUTPUT")
        subparser.set_defaults(run=handler)
        return subparser

    score = add_command("score", _score)
    score_table = add_command("score-table", _score_table)
    add_command("score-each", _score_each)
    resume = add_command("resume", _resume)
    load = add_command("load", _load)
    add_command("refresh", _refresh)
    add_command("validate", _validate)
    index = add_command("index", _index)
    distances = add_command("distances", _distances)
    extend = add_command("extend", _extend)
    add_command("twins", _twins)
    add_command("split", _split)
    add_command("measure-blocks", _measure_blocks)
    score_blocks = add_command("score-blocks", _score_blocks)
    shard = add_command("shard", _shard)

    for subparser in (score, load, index, extend):
        subparser.add_argument(
            "--quarantine",
            metavar="PATH",
            help="set malformed lines aside here instead of failing",
        )
    for subparser in (score, score_table):
        subparser.add_argument(
            "--single-file",
            action="store_true",
            help="write one part file; for small results",
        )
    for subparser in (score, score_table, distances):
        roots_group = subparser.add_mutually_exclusive_group()
        roots_group.add_argument(
            "--roots",
            type=int,
            nargs="+",
            metavar="ID",
            help="count only paths from these vertices",
        )
        roots_group.add_argument(
            "--roots-table",
            metavar="PATH",
            help="take the roots from a Parquet table's root column",
        )
    resume.add_argument(
        "--batches",
        type=int,
        default=16,
        help="how many batches to deal the roots into",
    )
    resume.add_argument(
        "--stop-after", type=int, metavar="N", help="stop after N batches"
    )
    index.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="how many buckets to write; by default, by size",
    )
    extend.add_argument(
        "--stored",
        required=True,
        metavar="PATH",
        help="the network to start from; it stays as it is",
    )
    sizes_kwargs = {"type": int, "nargs": 2, "default": (), "metavar": ("MIN", "MAX")}
    score_blocks.add_argument(
        "--sizes", **sizes_kwargs, help="score only the blocks with MIN to MAX edges"
    )
    shard.add_argument(
        "--shards",
        type=int,
        required=True,
        metavar="N",
        help="how many shards to write",
    )
    return parser
