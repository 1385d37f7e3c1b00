"""Find the exact top-scoring pairs of teammates without generating every pair.

The sum of two players' season totals is an upper bound on their combined points. Pairing a few top
scorers per game gives a lower bound for a team's best pairs, which is used as a pruning threshold.
A pair can reach the threshold only if one player, the anchor, scores at least half of it. The full
self-join is therefore limited to anchors and teammates who could score the remainder. If a game
still has many candidates, its lineup is split into blocks and the block pairs are distributed
across tasks to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from courtledger.operators.groups import join_back, not_matching, get_top_n_per_group
from courtledger.reports.players import player_games
from courtledger.workspace import spool

_ROSTER_KEYS = ["season", "team_id"]
_ROSTER_PLAYER_KEYS = [*_ROSTER_KEYS, "player_id"]
_LINEUP_KEYS = [*_ROSTER_KEYS, "game_id"]
_BLOCK_PAIR_KEYS = ["anchor_block", "partner_block"]
_PLAYERS_PER_BLOCK = 128


def find_top_scoring_pairs(stats: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top `limit` pairs per season and team by combined points in shared games."""
    stat_lines = spool(
        player_games(stats, having=["season", "pts"]).select(
            *_ROSTER_PLAYER_KEYS, "game_id", "pts"
        )
    )
    # Drop single-player lineups: they contribute to no pair and would only loosen the bounds.
    stat_lines = not_matching(
        stat_lines,
        spool(
            stat_lines.groupBy(_LINEUP_KEYS).count().filter("count = 1")[_LINEUP_KEYS]
        ),
    )
    player_totals = spool(
        stat_lines.groupBy(*_ROSTER_PLAYER_KEYS).agg(
            F.sum(greatest("pts", lit(0))).alias("gains"),
            F.sum(least("pts", lit(0))).alias("losses"),
        )
    )
    thresholds = _compute_pruning_thresholds(
        join_back(stat_lines, player_totals, _ROSTER_PLAYER_KEYS), limit
    )
    candidate_lines = spool(
        join_back(
            stat_lines,
            spool(_select_candidates(player_totals, thresholds)),
            _ROSTER_PLAYER_KEYS,
        )
    )
    pair_totals = _aggregate_shared_games(
        *_replicate_across_blocks(candidate_lines), _BLOCK_PAIR_KEYS
    )
    return _rank_pairs(pair_totals, limit).select(
        *_ROSTER_KEYS, "place", "player_a", "player_b", "games", "combined_pts"
    )


def _scorer_sort_key() -> Column:
    return struct(-col("gains"), "player_id")


def _replicate_across_blocks(stat_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return anchor rows and all rows, each replicated once per block on the other join side."""
    player_counts = {
        "anchor_block": count_if("is_anchor"),
        "partner_block": F.count("*"),
    }
    block_counts = [
        ceil(count / _PLAYERS_PER_BLOCK).alias(name)
        for name, count in player_counts.items()
    ]
    lines_with_counts = join_back(
        stat_lines,
        stat_lines.groupBy(_LINEUP_KEYS).agg(*block_counts).filter("anchor_block > 0"),
        _LINEUP_KEYS,
    )
    # The join has high fan-out, so Spark must not coalesce these partitions or broadcast a side.
    num_partitions = int(
        stat_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def replicate(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        df = df.withColumn(block_col, pmod(xxhash64("player_id"), block_col) + 1)
        df = df.withColumn(other_block_col, explode(sequence(lit(1), other_block_col)))
        return df.repartition(num_partitions, *_LINEUP_KEYS, *_BLOCK_PAIR_KEYS).hint(
            "merge"
        )

    return replicate(
        lines_with_counts.filter("is_anchor"), *_BLOCK_PAIR_KEYS
    ), replicate(lines_with_counts, *reversed(_BLOCK_PAIR_KEYS))


def _aggregate_shared_games(
    anchors: DataFrame, partners: DataFrame, block_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate shared games and combined points for each anchor and lower-ranked partner."""
    stat_line = struct("player_id", "pts", "losses", _scorer_sort_key().alias("order"))
    id_cols = ["anchor.player_id", "partner.player_id"]
    return (
        anchors.select(*_LINEUP_KEYS, *block_keys, stat_line.alias("anchor"))
        .join(
            partners.select(*_LINEUP_KEYS, *block_keys, stat_line.alias("partner")),
            [*_LINEUP_KEYS, *block_keys],
        )
        .filter(col("anchor.order") < col("partner.order"))
        .groupBy(
            *_ROSTER_KEYS,
            least(*id_cols).alias("player_a"),
            greatest(*id_cols).alias("player_b")
        )
        .agg(
            F.count("*").alias("games"),
            F.sum(col("anchor.pts") + col("partner.pts")).alias("combined_pts"),
            F.min(col("anchor.losses") + col("partner.losses")).alias("losses"),
        )
    )


def _pair_sort_key(points: Column, player_id: Column, partner_id: Column) -> Column:
    """Return an ascending sort key for pairs: most points first, then lowest player ids."""
    return struct(
        (-points).alias("negated_points"),
        least(player_id, partner_id).alias("player_a"),
        greatest(player_id, partner_id).alias("player_b"),
    )


def _rank_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    sort_key = _pair_sort_key(col("combined_pts"), col("player_a"), col("player_b"))
    return get_top_n_per_group(
        pairs.withColumn("standing", sort_key), _ROSTER_KEYS, ["standing"], limit
    )


def _compute_pruning_thresholds(stat_lines: DataFrame, limit: int) -> DataFrame:
    """Return a sort key per roster that at least `limit` pairs are guaranteed to reach.

    Rosters with fewer than `limit` pairs get no threshold.
    """
    top_scorers = get_top_n_per_group(
        stat_lines, _LINEUP_KEYS, [_scorer_sort_key()], limit + 1
    )
    # Shared games not counted here can only lower a pair's total through negative points.
    lower_bound = col("combined_pts") + col("losses")
    pair_lower_bounds = _aggregate_shared_games(top_scorers, top_scorers).withColumn(
        "combined_pts", lower_bound
    )
    cutoff_pairs = _rank_pairs(pair_lower_bounds, limit).filter(col("place") == limit)
    return cutoff_pairs.select(*_ROSTER_KEYS, col("standing").alias("bar"))


def _select_candidates(player_totals: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Keep players who could reach the threshold paired with the top scorer, and flag anchors."""
    top_scorers = get_top_n_per_group(
        player_totals, _ROSTER_KEYS, [_scorer_sort_key()], 1
    ).select(
        *_ROSTER_KEYS, col("player_id").alias("top_id"), col("gains").alias("top_gains")
    )

    def can_reach_threshold(partner_points_col: str, partner_id_col: str) -> Column:
        best_case_key = _pair_sort_key(
            col("gains") + col(partner_points_col),
            col("player_id"),
            col(partner_id_col),
        )
        return isnull("bar") | (best_case_key <= col("bar"))

    return (
        join_back(
            player_totals,
            top_scorers.join(thresholds, _ROSTER_KEYS, "left"),
            _ROSTER_KEYS,
        )
        .filter(can_reach_threshold("top_gains", "top_id"))
        .select(
            *player_totals.columns,
            can_reach_threshold("gains", "player_id").alias("is_anchor")
        )
    )
