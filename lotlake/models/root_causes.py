"""Attribute out-of-specification (OOS) events to sites, products and machines, controlling for each other.

Raw rates are confounded: a healthy machine looks bad if it mostly runs a difficult product. The model assumes

    OOS events = events x overall rate x site factor x product factor x machine factor

and fits one factor at a time while holding the other two fixed. Factors are stored as DataFrames rather than
driver-side arrays because product and machine cardinality is unbounded.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlake.analytics.events import get_distinct_sites, count_events
from lotlake.feeds import EQUIPMENT, EVENTS, PRODUCT_MASTER
from lotlake.operators.joins import join_on, join_salted
from lotlake.operators.series import SUM, Series, apply_per_series
from lotlake.operators.union import union_by_name
from lotlake.plans.cleaning import CleanView
from lotlake.scratch import snapshot, snapshot_and_measure

# ID column of each factor, ordered broadest first so that a site-wide problem is attributed to the site.
FACTORS = {"site": "site_id", "product": "product_id", "machine": "equipment_id"}

_SWEEP_HISTORY_SIZE = 5
# Maximum log-ratio distance between a sweep's starting point and the previous sweep's result.
_MAX_STEP_SIZE = 1.0
_CELLS_PER_PACK = 1_000
_COUNT_COLUMNS = ("event_count", "oos_count")


def rank_root_causes(clean: CleanView) -> DataFrame:
    """Run :func:`fit_factors` on the clean events, then label the results and rank them by ``excess_oos``."""
    events_df = clean.with_header(
        clean.rows(EVENTS, "equipment_id", allow_orphans=True), "site_id", "product_id"
    )
    dimensions = {
        "site": get_distinct_sites(clean, "site_name"),
        "product": clean.rows(PRODUCT_MASTER, "product_name"),
        "machine": clean.rows(EQUIPMENT, "equipment_type"),
    }
    labels_df = union_by_name(
        df.toDF("factor_id", "label").withColumn("factor", F.lit(factor))
        for factor, df in dimensions.items()
    )
    causes_df = join_on(
        fit_factors(count_events(events_df, *FACTORS.values())),
        labels_df,
        ["factor", "factor_id"],
        "left",
    )

    def add_rank(rows: DataFrame, series: Series) -> DataFrame:
        return series.running(
            rows,
            [F.desc(F.round("excess_oos", 6)), "factor_id"],
            "factor_rank",
            SUM,
            F.lit(1),
        )

    ranked_df = apply_per_series(causes_df, ["factor"], add_rank)
    leading_cols = ["factor", "factor_rank", "factor_id", "label"]
    return ranked_df.select(
        *leading_cols, *(name for name in causes_df.columns if name not in leading_cols)
    )


def fit_factors(
    cells_df: DataFrame,
    prior_events: float = 10.0,
    tolerance: float = 1e-6,
    max_sweeps: int = 1_000,
) -> DataFrame:
    """Fit the model to event and OOS counts per cell (a combination of site, product and machine).

    Args:
        prior_events: Prior strength: the number of OOS events at which the data carries as much weight as the
            neutral ratio of 1. This shrinkage stops a machine with two events, both OOS, from ranking first.
        tolerance: Convergence threshold on the largest relative change of any ratio in a sweep.

    Returns:
        One row per ``factor`` and ``factor_id`` with ``event_count``, ``oos_count``, ``expected_oos`` (given only
        the other factors), the fitted ``rate_ratio``, ``excess_oos`` (the OOS events attributed to this level)
        and ``z_score`` (observed minus expected count, in standard deviations).

    Raises:
        RuntimeError: If the ratios have not converged after ``max_sweeps``.
    """
    fitter = _FactorFitter(cells_df, prior_events)
    if not any(fitter.sweep() < tolerance for _ in range(max_sweeps)):
        raise RuntimeError(f"the rate ratios had not settled after {max_sweeps} sweeps")

    observed = F.col("oos_count")
    expected = F.col("expected_oos")
    return union_by_name(
        fitter.best_ratios(factor).select(
            F.lit(factor).alias("factor"),
            F.col(key).cast("string").alias("factor_id"),
            "event_count",
            observed,
            expected,
            "rate_ratio",
            (expected * (F.col("rate_ratio") - 1)).alias("excess_oos"),
            F.try_divide(observed - expected, F.sqrt(expected)).alias("z_score"),
        )
        for factor, key in FACTORS.items()
    )


class _FactorFitter:
    """Iterative solver that holds the cell counts and one table of log ratios per factor.

    Cells are packed into arrays by machine and by product, so a sweep joins ratios per pack instead of per cell.
    The site and product updates use the same machine ratios, so they share one aggregation over machines.

    Confounded factors converge slowly, as an effect shifts between them in small steps. To speed this up, each
    table keeps its recent iterates (``results``) and their residuals (``steps``), and a sweep starts from the
    weighted combination of iterates that minimizes the combined residual (Anderson acceleration).
    """

    def __init__(self, cells_df: DataFrame, prior_events: float):
        cells_df, overall_rate = snapshot_and_measure(
            cells_df, F.try_divide(F.sum("oos_count"), F.sum("event_count"))
        )
        self._rate = overall_rate or 0.0
        self._prior_events = prior_events
        self._packs = {
            factor: _pack_cells(cells_df, FACTORS[factor])
            for factor in ("product", "machine")
        }
        self._site_products: DataFrame | None = None
        self._tables: dict[str, DataFrame] = {}
        self._mixtures: dict[str, list[float]] = {}
        self._depth = 0

    def best_ratios(self, factor: str) -> DataFrame:
        """Compute the optimal ``rate_ratio`` for each level of ``factor``, holding the other factors fixed."""
        if factor == "machine":
            weighted_df = _unpack_cells(
                self._weighted(self._packs["product"], "site", "product")
            )
        else:
            weighted_df = self._weighted(
                self._summed_over_machines(), "product" if factor == "site" else "site"
            )
        key = FACTORS[factor]
        levels_df = _sum_by_keys(weighted_df.filter(F.isnotnull(key)), key).withColumn(
            "expected_oos", F.col("weight") * self._rate
        )
        ratio = (F.col("oos_count") + self._prior_events) / (
            F.col("expected_oos") + self._prior_events
        )
        return levels_df.withColumn("rate_ratio", ratio)

    def sweep(self) -> float:
        """Refit each factor in turn and return the largest relative change of any ratio."""
        self._depth = min(self._depth + 1, _SWEEP_HISTORY_SIZE)
        max_changes, gram_matrices = zip(*map(self._refit, FACTORS))
        self._site_products = None
        gram = sum(gram_matrices)
        if gram.diagonal().all():
            weights = np.linalg.solve(
                gram + 1e-10 * np.diag(gram.diagonal()), np.ones(self._depth)
            )
            self._mixtures = dict.fromkeys(FACTORS, (weights / weights.sum()).tolist())
        return max(max_changes)

    def _summed_over_machines(self) -> DataFrame:
        """Return totals per site and product using the current machine ratios."""
        if self._site_products is None:
            cells_df = _unpack_cells(self._weighted(self._packs["machine"], "machine"))
            self._site_products = snapshot(
                _sum_by_keys(cells_df, FACTORS["site"], FACTORS["product"])
            )
        return self._site_products

    def _weighted(self, rows: DataFrame, *factors: str) -> DataFrame:
        """Multiply the ``weight`` column by the current ratios of ``factors``."""
        for factor in (name for name in factors if name in self._tables):
            ratios_df = self._tables[factor].select(
                FACTORS[factor], F.exp(self._current(factor)).alias("ratio")
            )
            # Salt only the site join: one site may hold most rows, while a product or machine has few per site.
            join_fn = join_salted if factor == "site" else join_on
            joined_df = join_fn(rows, ratios_df, FACTORS[factor], how="left")
            rows = joined_df.withColumn(
                "weight", F.col("weight") * F.coalesce("ratio", F.lit(1.0))
            ).drop("ratio")
        return rows

    def _refit(self, factor: str) -> tuple[float, np.ndarray]:
        """Store one factor's optimal ratios and return the largest change and the Gram matrix of recent residuals."""
        key = FACTORS[factor]
        log_ratio = F.log("rate_ratio")
        levels_df = self.best_ratios(factor)
        history = {"results": F.array(log_ratio), "steps": F.array(log_ratio)}
        if factor in self._tables:
            levels_df = levels_df.join(self._tables[factor], key)
            latest = {"results": log_ratio, "steps": log_ratio - self._current(factor)}
            history = {
                name: F.slice(F.array_prepend(name, value), 1, self._depth)
                for name, value in latest.items()
            }

        residuals = [F.get("steps", lag) for lag in range(self._depth)]
        metrics_expr = F.array(
            F.max(F.abs(residuals[0])),
            *(F.sum(a * b) for a, b in product(residuals, residuals)),
        )
        history_df = levels_df.withColumns(history).select(key, *history)
        self._tables[factor], metrics = snapshot_and_measure(history_df, metrics_expr)
        self._mixtures[factor] = [1.0]
        max_change, *inner_products = (value or 0.0 for value in metrics)
        return max_change, np.reshape(inner_products, (self._depth, self._depth))

    def _current(self, factor: str) -> Column:
        latest = F.get("results", 0)
        extrapolated = sum(
            weight * F.get("results", lag)
            for lag, weight in enumerate(self._mixtures[factor])
        )
        return F.least(
            F.greatest(extrapolated, latest - _MAX_STEP_SIZE), latest + _MAX_STEP_SIZE
        )


def _pack_cells(cells_df: DataFrame, key: str) -> DataFrame:
    """Snapshot the cells of each site and ``key`` as packs (arrays) of up to about 1,000, each with ``weight`` 1."""
    group_keys = [FACTORS["site"], key]
    (nested_key,) = (name for name in FACTORS.values() if name not in group_keys)
    pack_counts_df = cells_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / _CELLS_PER_PACK).alias("n_packs")
    )
    joined_df = join_on(
        cells_df,
        snapshot(pack_counts_df.filter("n_packs > 1")),
        group_keys,
        "left",
        nulls_match=True,
    )
    partitioned_df = joined_df.withColumn(
        "pack", F.pmod(F.xxhash64(nested_key), "n_packs")
    ).repartition(*group_keys, "pack")
    packs_df = partitioned_df.groupBy(*group_keys, "pack").agg(
        F.collect_list(F.struct(nested_key, *_COUNT_COLUMNS)).alias("cells")
    )
    array_cols = (
        F.col("cells")[name].alias(name) for name in (nested_key, *_COUNT_COLUMNS)
    )
    return snapshot(
        packs_df.select(
            *group_keys,
            F.struct(*array_cols).alias("cells"),
            F.lit(1.0).alias("weight"),
        )
    )


def _unpack_cells(packs_df: DataFrame) -> DataFrame:
    """Explode packs into one row per cell, multiplying the pack's ``weight`` by the cell's event count.

    A site's packs share products and machines, so rebalancing by site lets most aggregation happen map-side.
    """
    array_cols = (f"cells.{name}" for name in packs_df.schema["cells"].dataType.names)
    cells_df = (
        packs_df.hint("rebalance", FACTORS["site"])
        .select("*", F.inline(F.arrays_zip(*array_cols)))
        .drop("cells")
    )
    return cells_df.withColumn("weight", F.col("weight") * F.col("event_count"))


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, "weight"))
    )
