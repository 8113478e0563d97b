"""Multi-source searches that switch from level-by-level BFS to a shortcut when the network turns out to be deep.

Preparing a shortcut also costs steps, so each is tried only after plain BFS has taken about as many. Shallow networks
never pay the setup cost, and networks that suit no shortcut slow down by only a small factor.
"""

from collections.abc import Iterator
from contextlib import suppress
from enum import Enum, auto
from functools import cache, partial

from pyspark.sql import DataFrame

from tieflow.operators.block_tree import BlockTree
from tieflow.operators.chains import Chains
from tieflow.operators.network import Network
from tieflow.operators.roots import Roots
from tieflow.operators.search_state import SearchDetail, Search
from tieflow.operators.seeds import BIT_LANES, VALUE_LANES, Seeds, seed_waves
from tieflow.operators.tiled_search import search_levels
from tieflow.plans.limits import DEEP_LEVELS

# A step on the contracted graph costs more than a plain BFS level. Contraction pays off when the longest
# chain, or the mean number of hops between adjacent junctions, reaches the respective threshold.
_LONG_CHAIN_HOPS, _LONG_MEAN_HOPS = 16, 3

# Approximate ratio of the steps needed to find blocks to those needed to find chains.
_BLOCKS_TO_CHAINS = 3


class Shortcut(Enum):
    """The structure to exploit in a deep network: long ``CHAINS`` (roads, pipes) or many consecutive ``BLOCKS``."""

    CHAINS = auto()
    BLOCKS = auto()


def search_waves(
    network: Network,
    roots: Roots,
    detail: SearchDetail,
    shortcut: Shortcut | None = None,
) -> Iterator[Search]:
    """Yield one search per wave of roots. An explicit ``shortcut`` is applied immediately."""
    depth_threshold = DEEP_LEVELS.of(network.spark)
    get_block_tree = cache(partial(BlockTree, network))

    def build_chains(seeds: Seeds) -> Chains:
        return Chains.of(network, kept=seeds.table.select("root AS id"))

    def try_shortcut(seeds: Seeds, depth: int) -> DataFrame | None:
        if depth == depth_threshold and _has_long_chains(chains := build_chains(seeds)):
            # If path counts overflow here, fall back to the other two plans, which can rescale them.
            with suppress(OverflowError):
                return chains.reach(seeds, detail)
        if (
            depth == _BLOCKS_TO_CHAINS * depth_threshold
            and get_block_tree().blocks >= depth_threshold
        ):
            return get_block_tree().reach(seeds, detail)
        return None

    for seeds in seed_waves(
        network, roots, BIT_LANES if detail == SearchDetail.DISTANCES else VALUE_LANES
    ):
        if shortcut is None:
            yield search_levels(
                network, seeds, detail, shortcut=partial(try_shortcut, seeds)
            )
        else:
            plan = (
                build_chains(seeds) if shortcut is Shortcut.CHAINS else get_block_tree()
            )
            yield Search(network, seeds, detail).adopt(plan.reach(seeds, detail))


def _has_long_chains(chains: Chains) -> bool:
    num_links = chains.network.degrees.totals["ends"] // 2
    return chains.walks.totals[
        "longest"
    ] >= _LONG_CHAIN_HOPS or num_links >= _LONG_MEAN_HOPS * (
        num_links - chains.relays.rows
    )
