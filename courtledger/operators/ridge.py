"""Distributed ridge regression for any number of unknowns, using iterative substructuring.

Neighbouring equations are grouped into blocks with a bounded number of terms, which are packed and
partitioned once. Most unknowns are local to one block and are solved within that block's task,
given the shared unknowns. Only the shared unknowns need distributed iterations, using conjugate
gradients on their Schur complement. An iteration therefore shuffles no terms, and a single-block
problem needs no distributed iterations. The recurrences follow Chronopoulos and Gear, "s-step
iterative methods for symmetric linear systems", and need one reduction per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, expr, inline, lit, posexplode

from courtledger.operators.groups import join_back, semi_join
from courtledger.operators.sequences import total, with_preceding_aggregates
from courtledger.workspace import spool

_UNKNOWN_KEYS = ["problem", "unknown"]
_EQUATION_KEYS = ["problem", "equation"]
_BLOCK_KEYS = ["problem", "block"]
_BLOCK_TOLERANCE = 1e-14
_MAX_BLOCK_TOLERANCE = 1e-4
# Blocks are hash-partitioned. Extra partitions make it less likely that two blocks share a task.
_TASKS_PER_BLOCK = 3

_PACKED_BLOCK_SCHEMA = (
    "row_length array<long>, term_column array<int>, term_weight array<double>, "
    "terms array<long>, penalty array<double>, squares array<double>, pull array<double>"
)


def solve_ridge(
    terms: DataFrame, block_terms: int = 1_000_000, tolerance: float = 1e-12
) -> DataFrame:
    """Solve each `problem`, returning the `value` and number of `terms` of each `unknown`.

    Each row of `terms` gives the `weight` of an unknown in an `equation`. It also holds that
    equation's `target`, the unknown's `penalty`, and a `neighborhood` that groups unknowns with
    many equations in common. The solver minimises the sum of squared errors plus each penalty times
    its squared value, stopping when the gradient norm falls to `tolerance` times its initial value.
    A block ends with the equation that brings its term count to at least `block_terms`.
    """
    unknown_ddl = f"unknown array<{terms.schema['unknown'].dataType.simpleString()}>"
    equations = _assign_blocks(terms, block_terms)
    num_partitions = (
        _TASKS_PER_BLOCK * equations.select(_BLOCK_KEYS).distinct().count() + 1
    )
    assigned_terms = join_back(
        terms.drop("neighborhood"), equations.hint("merge"), _EQUATION_KEYS
    )
    schema = f"{assigned_terms.select(_BLOCK_KEYS).schema.toDDL()}, {unknown_ddl}, {_PACKED_BLOCK_SCHEMA}"
    blocks = spool(
        assigned_terms.repartition(num_partitions, *_BLOCK_KEYS)
        .groupBy(_BLOCK_KEYS)
        .applyInArrow(_pack_block, schema)
    )
    shared = _find_shared_unknowns(blocks)
    if not shared.isEmpty():
        coupled_blocks = semi_join(
            blocks,
            _explode_shared_unknowns(shared, "value").select(_BLOCK_KEYS).distinct(),
        )
        coupled_blocks = (
            coupled_blocks.repartition(num_partitions, *_BLOCK_KEYS)
            .sortWithinPartitions(_BLOCK_KEYS)
            .persist()
        )
        try:
            shared = _solve_shared_unknowns(coupled_blocks, shared, tolerance)
        finally:
            coupled_blocks.unpersist()
    blocks = blocks.repartition(num_partitions, *_BLOCK_KEYS)
    solved = _solve_blocks(blocks, shared, "value", _BLOCK_TOLERANCE, final=True)
    columns = [*_UNKNOWN_KEYS, "terms", "value"]
    return solved.select(columns).union(shared.select(columns))


def _assign_blocks(terms: DataFrame, block_terms: int) -> DataFrame:
    """Assign each equation a `block`, based on its neighborhood with the fewest equations."""
    neighborhood_keys = ["problem", "neighborhood"]
    term_counts = spool(
        terms.groupBy(*_EQUATION_KEYS, "neighborhood").agg(count("*").alias("terms"))
    )
    neighborhood_sizes = term_counts.groupBy(neighborhood_keys).agg(
        count("*").alias("equations")
    )
    equations = (
        join_back(term_counts, neighborhood_sizes.hint("merge"), neighborhood_keys)
        .groupBy(_EQUATION_KEYS)
        .agg(
            F.sum("terms").alias("terms"),
            expr("min(struct(equations, neighborhood)).neighborhood AS neighborhood"),
        )
    )
    order_by = ["neighborhood", "equation"]
    term_total = total(col("terms"))
    ordered = with_preceding_aggregates(
        spool(equations), ["problem"], order_by, before=term_total
    )
    block_expr = f"coalesce(before, 0) div {block_terms} AS block"
    return spool(ordered.selectExpr(*_EQUATION_KEYS, block_expr))


def _find_shared_unknowns(blocks: DataFrame) -> DataFrame:
    """Return the unknowns that occur in multiple blocks, with their `places` and a `value` of 0."""
    exploded = posexplode(arrays_zip("unknown", "terms", "penalty", "squares"))
    block_unknowns = blocks.select(*_BLOCK_KEYS, exploded).select(
        *_BLOCK_KEYS, col("pos").alias("column"), "col.*"
    )
    return spool(
        block_unknowns.groupBy(_UNKNOWN_KEYS)
        .agg(
            expr("collect_list(struct(block, column)) AS places"),
            expr("sum(terms) AS terms"),
            expr("max(penalty) AS penalty"),
            expr("max(penalty) + sum(squares) AS diagonal"),
        )
        .filter("size(places) > 1")
        .withColumn("value", lit(0.0))
    )


def _explode_shared_unknowns(shared: DataFrame, fixed_col: str) -> DataFrame:
    return shared.select("problem", inline("places"), col(fixed_col).alias("given"))


def _solve_blocks(
    blocks: DataFrame,
    shared: DataFrame,
    fixed_col: str,
    tolerance: float,
    final: bool = False,
) -> DataFrame:
    """Solve each block with its shared unknowns fixed at the values in `fixed_col`.

    Return the shared unknowns with each block's contribution to their `gradient`, or the local
    unknowns if `final` is set. Any column other than `value` is an increment, so targets do not apply.
    """
    schema = f"{shared.select(*_UNKNOWN_KEYS, 'terms').schema.toDDL()}, value double, gradient double"
    cogrouped = blocks.groupBy(_BLOCK_KEYS).cogroup(
        _explode_shared_unknowns(shared, fixed_col).groupBy(_BLOCK_KEYS)
    )
    return cogrouped.applyInArrow(
        lambda block, fixed: _solve_block(
            block, fixed, fixed_col == "value", tolerance, final
        ),
        schema,
    )


def _with_gradient(
    blocks: DataFrame, state: DataFrame, fixed_col: str, tolerance: float
) -> DataFrame:
    block_gradients = _solve_blocks(blocks, state, fixed_col, tolerance).groupBy(
        _UNKNOWN_KEYS
    )
    gradients = block_gradients.agg(F.sum("gradient").alias("gradient")).hint("merge")
    joined = join_back(state, gradients, _UNKNOWN_KEYS)
    return spool(
        joined.withColumn("gradient", expr(f"gradient + penalty * {fixed_col}"))
    )


def _solve_shared_unknowns(
    blocks: DataFrame, shared: DataFrame, tolerance: float
) -> DataFrame:
    """Run conjugate gradients and return the shared unknowns with their converged `value`."""
    state = _with_gradient(blocks, shared, "value", _BLOCK_TOLERANCE)
    state = state.withColumns(
        dict.fromkeys(["residual", "first_residual"], -col("gradient"))
    )
    state = state.withColumns(dict.fromkeys(["direction", "bend"], lit(0.0))).drop(
        "gradient"
    )
    state = state.withColumns(dict.fromkeys(["fit", "step"], lit(None).cast("double")))

    squared_ratio_expr = (
        "try_divide(sum(pow(residual, 2)), sum(pow(first_residual, 2))) AS squares"
    )
    while True:
        squared_ratios = state.groupBy("problem").agg(expr(squared_ratio_expr))
        relative_residual = squared_ratios.selectExpr("sqrt(max(squares))").first()[0]
        if not relative_residual or relative_residual <= tolerance:
            return state
        # Relax the inner tolerance as the residual shrinks, since smaller steps need less precision.
        # See Simoncini and Szyld, "Theory of inexact Krylov subspace methods".
        inner_tolerance = min(
            _BLOCK_TOLERANCE / min(relative_residual, 1), _MAX_BLOCK_TOLERANCE
        )
        state = state.withColumn(
            "guess", expr("coalesce(try_divide(residual, diagonal), 0)")
        )
        state = _with_gradient(blocks, state, "guess", inner_tolerance)
        state = spool(
            _take_conjugate_gradient_step(
                state.withColumnRenamed("gradient", "curvature")
            )
        )


def _take_conjugate_gradient_step(state: DataFrame) -> DataFrame:
    scalars = (
        state.groupBy("problem")
        .agg(
            expr("sum(residual * guess) AS fit"),
            expr("sum(curvature * guess) AS energy"),
            expr("coalesce(try_divide(sum(residual * guess), max(fit)), 0) AS carry"),
            expr("max(step) AS step"),
        )
        .withColumn(
            "energy", expr("energy - coalesce(try_divide(carry * fit, step), 0)")
        )
        .selectExpr(
            "problem", "fit", "carry", "coalesce(try_divide(fit, energy), 0) AS step"
        )
    )
    return (
        join_back(state.drop("fit", "step"), scalars, ["problem"])
        .withColumn("direction", expr("guess + carry * direction"))
        .withColumn("bend", expr("curvature + carry * bend"))
        .withColumn("value", expr("value + step * direction"))
        .withColumn("residual", expr("residual - step * bend"))
        .drop("guess", "curvature", "carry")
    )


def _pack_block(terms: pa.Table) -> pa.Table:
    """Pack a block into a row of arrays: one indexed by equation, two by term, the rest by unknown."""
    terms = terms.sort_by("equation")
    equations, unknowns = (
        terms[name].combine_chunks().dictionary_encode("encode")
        for name in ("equation", "unknown")
    )
    col_indices = unknowns.indices.to_numpy()
    weight, target, penalty = (
        terms[name].cast(pa.float64()).to_numpy()
        for name in ("weight", "target", "penalty")
    )
    penalties = np.zeros(len(unknowns.dictionary))
    np.maximum.at(penalties, col_indices, penalty)
    arrays = {
        "unknown": unknowns.dictionary,
        "row_length": np.bincount(equations.indices),
        "term_column": col_indices,
        "term_weight": weight,
        "terms": np.bincount(col_indices),
        "penalty": penalties,
        "squares": np.bincount(col_indices, weight**2),
        "pull": np.bincount(col_indices, weight * target),
    }
    block = terms.select(_BLOCK_KEYS).slice(0, 1)
    for name, values in arrays.items():
        block = block.append_column(
            name, pa.ListArray.from_arrays([0, len(values)], values)
        )
    return block


def _solve_block(
    block: pa.Table, fixed: pa.Table, with_targets: bool, tolerance: float, final: bool
) -> pa.Table:
    unknown, *arrays = (
        list_col[0].values for list_col in block.drop_columns(_BLOCK_KEYS).columns
    )
    row_lengths, col_indices, weight, terms, penalty, squares, rhs = (
        array.to_numpy() for array in arrays
    )
    row_offsets, col_indices, rhs = (
        np.cumsum(row_lengths) - row_lengths,
        col_indices.astype(np.intp),
        rhs * with_targets,
    )
    products = np.empty_like(weight)

    def apply_gram_matrix(vector: np.ndarray) -> np.ndarray:
        vector.take(col_indices, out=products, mode="clip")
        fitted = np.add.reduceat(
            np.multiply(weight, products, out=products), row_offsets
        )
        return np.bincount(
            col_indices, np.multiply(weight, fitted.repeat(row_lengths), out=products)
        )

    solution = np.zeros(len(terms))
    is_free = np.ones(len(terms), bool)
    solution[fixed["column"].to_numpy()] = fixed["given"].to_numpy()
    is_free[fixed["column"].to_numpy()] = False
    diagonal = penalty + squares
    preconditioner = np.divide(
        1, diagonal, out=np.zeros_like(solution), where=is_free & (diagonal > 0)
    )

    residual = rhs - apply_gram_matrix(solution)
    direction = preconditioner * residual
    norm_sq = initial_norm_sq = np.sum(residual * direction)
    while norm_sq > tolerance**2 * initial_norm_sq:
        hessian_product = penalty * direction + apply_gram_matrix(direction)
        step = norm_sq / np.sum(direction * hessian_product)
        solution = solution + step * direction
        residual = residual - step * hessian_product
        norm_sq, previous_norm_sq = np.sum(preconditioner * residual**2), norm_sq
        direction = preconditioner * residual + norm_sq / previous_norm_sq * direction

    problem = pa.repeat(block["problem"][0], len(terms))
    columns = [problem, unknown, terms, solution, apply_gram_matrix(solution) - rhs]
    return pa.table(columns, [*_UNKNOWN_KEYS, "terms", "value", "gradient"]).filter(
        is_free == final
    )
