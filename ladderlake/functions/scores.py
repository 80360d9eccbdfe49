"""Tier and score expressions for creatures, types and formats."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from ladderlake.functions.arithmetic import label_by_threshold

# Minimum usage percentage for each label.
USAGE_TIERS = {20: "S-Tier", 10: "A-Tier", 5: "B-Tier", 1: "C-Tier"}
DOMINANCE_LEVELS = {30: "Dominant", 20: "Popular", 10: "Viable", 5: "Niche"}
HIGH_USAGE = 10
MEDIUM_USAGE = 5

# Minimum base stat total for each label.
LEGENDARY_TOTAL = 600
STAT_TIERS = {LEGENDARY_TOTAL: "Legendary", 520: "High", 450: "Medium", 350: "Low"}

# The last creature id of generations 1 to 8. Later ids are generation 9.
GENERATION_LAST_IDS = (151, 251, 386, 493, 649, 721, 809, 905)

# Weights of rank and usage in the viability score.
RANK_WEIGHT = Decimal("0.3")
USAGE_WEIGHT = Decimal("0.7")

# Maximum absolute change in usage, in percentage points, for a trend to count as stable.
STABLE_CHANGE = Decimal("0.5")


def usage_tier(usage: Column) -> Column:
    """Map a usage percentage to a tier, from ``S-Tier`` down to ``D-Tier``."""
    return label_by_threshold(usage, USAGE_TIERS, otherwise="D-Tier")


def meta_dominance(usage: Column) -> Column:
    """Map a usage percentage to a dominance level, from ``Dominant`` down to ``Rare``."""
    return label_by_threshold(usage, DOMINANCE_LEVELS, otherwise="Rare")


def stat_tier(total_stats: Column) -> Column:
    """Map a base stat total to a tier, from ``Legendary`` down to ``Very Low``. Null maps to ``Very Low``."""
    return label_by_threshold(total_stats, STAT_TIERS, otherwise="Very Low")


def is_legendary(total_stats: Column) -> Column:
    """Check whether the base stat total reaches the highest stat tier; false if it is null."""
    return coalesce(total_stats >= LEGENDARY_TOTAL, lit(False))


def generation(creature_id: Column) -> Column:
    """Return the generation (1 to 9) that introduced a creature."""
    generation_by_first_id = {
        last_id + 1: gen for gen, last_id in enumerate(GENERATION_LAST_IDS, start=2)
    }
    return label_by_threshold(creature_id, generation_by_first_id, otherwise=1)


def rank_points(rank: Column) -> Column:
    """Return ``100 - rank``, which is negative beyond rank 100."""
    return 100 - rank.cast("bigint")


def viability(rank: Column, usage: Column) -> Column:
    """Compute the weighted sum of rank points and usage as a decimal of scale 2; null if the rank is null."""
    weighted_sum = lit(RANK_WEIGHT) * rank_points(rank) + lit(USAGE_WEIGHT) * usage
    return weighted_sum.cast("decimal(12,2)")


def trend_direction(change: Column) -> Column:
    """Classify a change in usage as ``Rising``, ``Falling`` or ``Stable``. Null maps to ``Stable``."""
    return (
        when(change > lit(STABLE_CHANGE), "Rising")
        .when(change < lit(-STABLE_CHANGE), "Falling")
        .otherwise("Stable")
    )
