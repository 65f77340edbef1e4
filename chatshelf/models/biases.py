"""Joint estimation of user and book rating biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.operators.joins import prepare_lookup, materialize_if_large
from chatshelf.runtime.scratch import RollingTable

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class BiasSettings:
    """L2 penalties on the biases, and the convergence tolerance for the largest bias correction."""

    user_damping: float = 15.0
    book_damping: float = 10.0
    tolerance: float = 1e-7


class BiasSolver:
    """Solver for the biases that minimize the L2-regularized squared error of ``mean + user bias + book bias``.

    The output schema is ``(kind, member_id, n_ratings, bias)``. With the book biases fixed, the user biases are
    damped means and vice versa, so each iteration runs two joins and two aggregations over ``ratings``, which
    should be materialized.
    """

    def __init__(
        self,
        ratings: DataFrame,
        global_mean: float,
        settings: BiasSettings = BiasSettings(),
    ):
        self._settings = settings
        self._ratings = ratings.select(
            "user_id", "book_id", (F.col("rating") - global_mean).alias("offset")
        )
        self._join_users = prepare_lookup(
            self._ratings,
            materialize_if_large(self._user_means(self._ratings)),
            "user_id",
        )
        book_means = _damped_means(
            self._ratings, "book", "offset", settings.book_damping
        )
        self._join_books = prepare_lookup(
            self._ratings, materialize_if_large(book_means), "book_id"
        )

    def solve(self) -> DataFrame:
        """Solve for the biases with conjugate gradients, since alternating mean updates converge slowly.

        Eliminating the user biases leaves a linear system in the book biases alone. It is solved with the
        preconditioned conjugate gradient variant that needs one reduction per iteration (Chronopoulos and
        Gear, 1989). Its vectors are columns of a per-book table; only three aggregates are collected to the driver.
        """
        # r is the residual, u the preconditioned residual and p the search direction; w = A @ u and s = A @ p.
        ratings_by_book = self._join_users(self._user_means(self._ratings)).groupBy(
            "book_id"
        )
        state = RollingTable(self._ratings.sparkSession)
        books = state.replace(
            ratings_by_book.agg(
                F.expr("count(*) AS n_ratings"), F.expr("sum(offset - user_bias) AS r")
            )
        )
        books = books.selectExpr("*", "0D AS book_bias", "0D AS p", "0D AS s")
        gamma, alpha = float("inf"), 1.0
        for _ in range(_MAX_ITERATIONS):
            books, metrics = state.replace_with_totals(
                self._with_u_and_w(books),
                gamma=F.expr("sum(r * u)"),
                delta=F.expr("sum(w * u)"),
                largest=F.expr("coalesce(max(abs(u)), 0)"),
            )
            if metrics["largest"] <= self._settings.tolerance:
                return self._members(books)
            beta = metrics["gamma"] / gamma
            gamma = metrics["gamma"]
            alpha = gamma / (metrics["delta"] - beta * gamma / alpha)
            books = books.withColumns(
                {"p": F.expr(f"u + {beta}D * p"), "s": F.expr(f"w + {beta}D * s")}
            ).selectExpr(
                "book_id",
                "n_ratings",
                "p",
                "s",
                f"r - {alpha}D * s AS r",
                f"book_bias + {alpha}D * p AS book_bias",
            )
        raise RuntimeError(f"The biases did not converge to {self._settings.tolerance}")

    def _with_u_and_w(self, books: DataFrame) -> DataFrame:
        books = books.selectExpr(
            "*", f"r / (n_ratings + {self._settings.book_damping}D) AS u"
        )
        with_user_means = self._join_users(
            self._user_means(self._join_books(books.select("book_id", "u")), "u")
        )
        user_mean_sums = with_user_means.groupBy("book_id").agg(
            F.sum("user_bias").alias("echo")
        )
        return books.join(user_mean_sums, "book_id").selectExpr("*", "r - echo AS w")

    def _user_means(self, df: DataFrame, value_expr: str = "offset") -> DataFrame:
        return _damped_means(df, "user", value_expr, self._settings.user_damping)

    def _users_given(self, books: DataFrame) -> DataFrame:
        return self._user_means(
            self._join_books(books.select("book_id", "book_bias")), "offset - book_bias"
        )

    def _members(self, books: DataFrame) -> DataFrame:
        user_biases = self._users_given(books).selectExpr(
            "'user'", "user_id", "n_ratings", "user_bias"
        )
        biases = user_biases.union(
            books.selectExpr("'book'", "book_id", "n_ratings", "book_bias")
        )
        return biases.toDF("kind", "member_id", "n_ratings", "bias")


def _damped_means(
    df: DataFrame, kind: str, value_expr: str, damping: float
) -> DataFrame:
    mean = F.expr(f"sum({value_expr}) / (count(*) + {damping}D) AS {kind}_bias")
    return df.groupBy(f"{kind}_id").agg(F.expr("count(*) AS n_ratings"), mean)
