"""Tree-structured Parzen estimator (Bergstra et al., 2011), applied to all searches in a trial log at once.

A search's finished trials are split into the best few (*good*) and the rest (*bad*). Each group has a
density per hyperparameter: a uniform prior plus a Gaussian kernel centred on each trial. Candidates
score well where the good density is high and the bad density is low.

A Taylor expansion avoids joining each candidate to every trial in its search. In units of kernel width,
exp(-(x - v)^2 / 2) = exp(-x^2 / 2) * sum over k of x^k * exp(-v^2 / 2) * v^k / k!, so summing the first
`SERIES_TERMS` coefficients over the trials v gives the density at any x to full double precision.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faremill.functions.draws import seeded_hash, uniform
from faremill.functions.numeric import to_sql_literal
from faremill.functions.search_space import (
    INTERVALS,
    MAX_LAYERS,
    HYPERPARAMETERS,
    hyperparameter_from_unit,
)
from faremill.operators.joins import join_lookup
from faremill.operators.ordering import repeat_rows, with_rank
from faremill.session import shuffle_partitions
from faremill.spec import SEED

RANDOM_TRIALS = 20
MAX_GOOD_TRIALS = 25
CANDIDATES = 24
KERNEL_WIDTH = 0.2
# Enough terms for all |x|, |v| <= 0.5 / KERNEL_WIDTH, which covers the whole search space.
SERIES_TERMS = 40
# A search summary holds one series per numeric hyperparameter, plus the good trials and their hyperparameters.
_SUMMARY_BYTES = 8 * (
    len(INTERVALS) * (SERIES_TERMS + 4) + MAX_GOOD_TRIALS * (len(HYPERPARAMETERS) + 8)
)


def _normalized_settings() -> Column:
    """Return a trial's numeric hyperparameters, centred on their range midpoints and in units of kernel width."""
    unit_values = F.array(
        *(interval.to_unit(F.col(name)) for name, interval in INTERVALS.items())
    )
    return F.transform(unit_values, lambda value: (value - 0.5) / KERNEL_WIDTH)


def search_summaries(trials: DataFrame, min_finished: int = RANDOM_TRIALS) -> DataFrame:
    """Return one bounded-size summary row per run with at least `min_finished` finished trials.

    Each row has the `finished` count, the `good` trials, and aggregates over all finished trials: `series`
    (coefficients per numeric hyperparameter, highest power first) and `depths` (trials per layer count).
    """
    finished = trials.filter("loss IS NOT NULL").withColumn(
        "point", _normalized_settings()
    )

    powers = reversed(range(SERIES_TERMS))
    series_sql = ", ".join(
        f"sum(height * pow(v, {k})) / {to_sql_literal(float(math.factorial(k)))}"
        for k in powers
    )
    depths_sql = ", ".join(
        f"count_if(n_layers = {depth})" for depth in range(1, MAX_LAYERS + 1)
    )
    run_stats = (
        finished.selectExpr("run_id", "n_layers", "posexplode(point) AS (axis, v)")
        .selectExpr("*", "exp(-v * v / 2) AS height")
        .groupBy("run_id", "axis")
        .agg(
            F.expr(
                f"struct(axis, array({series_sql}) AS series, array({depths_sql}) AS depths, count(*) AS n) AS sums"
            )
        )
        .groupBy("run_id")
        .agg(F.expr("sort_array(collect_list(sums)) AS axes"))
        .selectExpr(
            "run_id",
            "axes.series AS series",
            "axes[0].depths AS depths",
            "axes[0].n AS finished",
        )
        .filter(F.col("finished") >= min_finished)
    )

    loss_window = Window.partitionBy("run_id").orderBy("loss", "trial_id")
    top_trials = (
        finished.withColumn("place", F.row_number().over(loss_window))
        .filter(F.col("place") <= MAX_GOOD_TRIALS)
        .groupBy("run_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, point, n_layers))) AS leaders"
            )
        )
    )
    good_trials_sql = "slice(leaders, 1, int(ceil(sqrt(finished) / 4))) AS good"
    return run_stats.join(top_trials, "run_id").selectExpr(
        *run_stats.columns, good_trials_sql
    )


def _with_score(candidates: DataFrame) -> DataFrame:
    """Add `score`, the log ratio of good to bad density, to candidates already joined with their search summary."""
    kernel_sums = """
        transform(point, (x, axis) -> struct(
            aggregate(good, 0D, (total, trial) -> total + exp(-pow(x - trial.point[axis], 2) / 2)) AS of_good,
            aggregate(series[axis], 0D, (total, coefficient) -> total * x + coefficient) * exp(-x * x / 2) AS of_all
        ))
    """
    kernel_peak = to_sql_literal(1 / (KERNEL_WIDTH * math.sqrt(2 * math.pi)))
    numeric_score = f"""
        aggregate({kernel_sums}, 0D, (total, kernels) -> total
            + ln((1 + {kernel_peak} * kernels.of_good) / (size(good) + 1))
            - ln((1 + {kernel_peak} * (kernels.of_all - kernels.of_good)) / (finished - size(good) + 1)))
    """
    n_good_at_depth = "size(filter(good, trial -> trial.n_layers = n_layers))"
    depth_score = f"""
        ln((1 + {n_good_at_depth}) / (size(good) + {MAX_LAYERS}))
        - ln((1 + depths[n_layers - 1] - {n_good_at_depth}) / (finished - size(good) + {MAX_LAYERS}))
    """
    return candidates.withColumn("point", _normalized_settings()).selectExpr(
        "*", f"{numeric_score} + {depth_score} AS score"
    )


def rank_queue(trials: DataFrame) -> DataFrame:
    """Rank queued trials by descending score for each search that has finished its random phase."""
    queued = trials.filter("status = 'new'")
    joined = join_lookup(
        queued,
        search_summaries(trials),
        ["run_id"],
        salt_by="trial_id",
        row_bytes=_SUMMARY_BYTES,
    )
    scored = _with_score(joined).select("trial_id", "run_id", "score")
    ranked = with_rank(scored, ["run_id"], [F.desc("score"), "trial_id"], "place")
    return ranked.selectExpr("trial_id", "run_id", "score", "int(place) AS queue_rank")


def next_trial_slots(runs: DataFrame, trials: DataFrame) -> DataFrame:
    """Return the next `parallelism` trial numbers for each run, at least one per run."""
    trial_counts = trials.groupBy("run_id").agg(
        F.count("*").alias("logged"), F.count("loss").alias("n_finished")
    )
    slot_counts = (
        runs.selectExpr("run_id", "greatest(parallelism, 1) AS slots")
        .join(trial_counts, "run_id", "left")
        .fillna(0)
    )
    return repeat_rows(slot_counts, "slots", "slot").selectExpr(
        "run_id", "int(logged + slot + 1) AS trial_no", "n_finished"
    )


def propose_trials(
    slots: DataFrame,
    trials: DataFrame,
    min_finished: int = RANDOM_TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Propose hyperparameters for each slot (run_id, trial_no), with a `guided` flag and, if guided, a `score`.

    Each guided slot samples its own candidates from the good density and keeps the highest-scoring one. A run
    with too few finished trials has no good trials, so its slots each take one sample from the uniform prior.
    """
    summaries = search_summaries(trials, min_finished)
    unit_samples = F.transform(
        F.expr(f"sequence(0, {len(INTERVALS) - 1})"),
        lambda axis: _sample_numeric_setting(axis, seed),
    )
    # Slots are small but compute-intensive, so repartition them explicitly.
    slots = slots.repartition(
        shuffle_partitions(slots.sparkSession), "run_id", "trial_no"
    )
    candidates = (
        join_lookup(
            slots,
            summaries,
            ["run_id"],
            salt_by="trial_no",
            row_bytes=_SUMMARY_BYTES,
            how="left",
        )
        .selectExpr("*", "good IS NOT NULL AS guided")
        .selectExpr(
            "*", f"explode(sequence(1, IF(guided, {CANDIDATES}, 1))) AS candidate_no"
        )
        .withColumns({"units": unit_samples, "n_layers": _sample_layer_count(seed)})
        .withColumns(
            {
                name: hyperparameter_from_unit(name, F.col("units")[axis])
                for axis, name in enumerate(INTERVALS)
            }
        )
    )
    best_candidate = F.max(F.struct("score", *HYPERPARAMETERS)).alias("best")
    proposals = (
        _with_score(candidates).groupBy(*slots.columns, "guided").agg(best_candidate)
    )
    return proposals.select(
        *slots.columns,
        "guided",
        *(f"best.{name}" for name in (*HYPERPARAMETERS, "score")),
    )


def _sample_uniform(seed: int, stream_name: str, *axis: Column) -> Column:
    return uniform(
        seeded_hash(
            f"{seed}:{stream_name}", "run_id", "trial_no", "candidate_no", *axis
        )
    )


def _sample_mixture_component(uniform_sample: Column, prior_weight: int) -> Column:
    """Sample a good trial, or null for the prior, which has the weight of `prior_weight` trials."""
    return F.get(
        "good",
        F.floor(uniform_sample * (F.array_size("good") + prior_weight)).cast("int"),
    )


def _sample_numeric_setting(axis: Column, seed: int) -> Column:
    """Sample a numeric hyperparameter from the good density, scaled to the unit interval."""
    centre = _sample_mixture_component(
        _sample_uniform(seed, "member", axis), prior_weight=1
    )["point"][axis]
    # Box-Muller turns two uniform samples into a normal one; acos(cos()) reflects out-of-range values into [0, 1].
    normal = F.sqrt(-2 * F.log(_sample_uniform(seed, "radius", axis))) * F.cos(
        _sample_uniform(seed, "angle", axis) * math.tau
    )
    kernel_sample = (
        F.acos(F.cos(((centre + normal) * KERNEL_WIDTH + 0.5) * math.pi)) / math.pi
    )
    return F.coalesce(kernel_sample, _sample_uniform(seed, "prior", axis))


def _sample_layer_count(seed: int) -> Column:
    """Sample the number of layers from the good density."""
    component = _sample_mixture_component(
        _sample_uniform(seed, "depth member"), prior_weight=MAX_LAYERS
    )
    return F.coalesce(
        component["n_layers"],
        hyperparameter_from_unit("n_layers", _sample_uniform(seed, "depth prior")),
    )
