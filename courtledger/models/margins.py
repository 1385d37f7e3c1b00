"""Linear regression of the winning margin on rebound, assist and block differentials."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from courtledger.reports.teams import BOX_METRICS
from courtledger.schemas import BIGINT, DOUBLE, STRING, struct_of
from courtledger.session import create_small_dataframe

_TERMS = ("intercept", *BOX_METRICS)
_FIT_SCHEMA = struct_of(term=STRING, coefficient=DOUBLE, games=BIGINT, r_squared=DOUBLE)


def fit_margin_regression(matchups: DataFrame) -> DataFrame:
    """Fit an OLS regression of home margin on home-minus-visitor totals; return one row per term.

    Only games with all six totals are used. Spark sums the cross products as exact integers, and
    the four normal equations are solved with rational arithmetic. A singular system or constant
    margin is therefore detected exactly; the coefficients and `r_squared` are then null.
    """
    variables = [
        lit(1),
        *[col(f"home_{metric}") - col(f"visitor_{metric}") for metric in BOX_METRICS],
        col("margin"),
    ]
    variables = [variable.cast("decimal(19, 0)") for variable in variables]
    cross_products = [array(*[F.sum(a * b) for b in variables]) for a in variables]
    sums = matchups.dropna().agg(*cross_products).first()
    *equations, margin_sums = [[Fraction(total or 0) for total in row] for row in sums]

    num_games = equations[0][0]
    coefficients, r_squared = [None] * len(_TERMS), None
    solution = _solve_normal_equations(equations)
    if solution and (ss_total := margin_sums[-1] - margin_sums[0] ** 2 / num_games):
        ss_residual = margin_sums[-1] - sum(
            a * b for a, b in zip(solution, margin_sums)
        )
        coefficients, r_squared = map(float, solution), float(
            1 - ss_residual / ss_total
        )
    result_rows = [
        (term, value, int(num_games), r_squared)
        for term, value in zip(_TERMS, coefficients)
    ]
    return create_small_dataframe(matchups.sparkSession, result_rows, _FIT_SCHEMA)


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve an augmented matrix by Gauss-Jordan elimination; return None if the system is singular.

    The coefficient matrix is positive semi-definite, so a zero pivot implies that it is singular.
    """
    for index in range(len(equations)):
        pivot = equations[index][index]
        if not pivot:
            return None
        pivot_row = [value / pivot for value in equations[index]]
        equations = [
            [a - row[index] * b for a, b in zip(row, pivot_row)] for row in equations
        ]
        equations[index] = pivot_row
    return [row[-1] for row in equations]
