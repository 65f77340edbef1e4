"""Multiplication of matrices stored in coordinate (COO) format, ``(pair_id, side, i, j, v)``, or as rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatshelf.operators.joins import lookup_join
from chatshelf.runtime.partitioning import get_shuffle_partitions
from chatshelf.runtime.scratch import materialize

# Number of inner indices whose products are summed within one task before the shuffle.
BAND_WIDTH = 256
# Target maximum number of cells per inner index that each operand contributes to a tile.
TILE_SIDE = 128


def _assign_bands(cells: DataFrame, band_width: int) -> DataFrame:
    return cells.selectExpr(
        "pair_id",
        "side = 'a' AS is_a",
        "if(is_a, i, j) AS outer",
        "if(is_a, j, i) AS inner",
        f"inner div {band_width} AS band",
        "v",
    )


def _compute_band_stats(cells: DataFrame, band_width: int) -> DataFrame:
    """Compute operand dimensions, cell counts and multiplication counts per pair and band of inner indices."""
    per_index = (
        _assign_bands(cells, band_width)
        .groupBy("pair_id", "band", "inner")
        .agg(
            F.expr("count_if(is_a) AS a_cells"),
            F.expr("count_if(NOT is_a) AS b_cells"),
            F.expr("max(if(is_a, outer + 1, NULL)) AS a_rows"),
            F.expr("max(if(is_a, NULL, outer + 1)) AS b_cols"),
        )
    )
    return per_index.groupBy("pair_id", "band").agg(
        F.expr("max(a_rows) AS a_rows"),
        F.expr("max(if(a_cells > 0, inner + 1, NULL)) AS a_cols"),
        F.expr("max(if(b_cells > 0, inner + 1, NULL)) AS b_rows"),
        F.expr("max(b_cols) AS b_cols"),
        F.expr("max(a_cells) AS a_cells"),
        F.expr("max(b_cells) AS b_cells"),
        F.expr("sum(a_cells * b_cells) AS multiplications"),
    )


def _validate_pair_shapes(band_stats: DataFrame) -> DataFrame:
    shape_cols = ["a_rows", "a_cols", "b_rows", "b_cols"]
    dimensions = [F.max(name).alias(name) for name in shape_cols]
    pairs = band_stats.groupBy("pair_id").agg(
        *dimensions, F.sum("multiplications").alias("n")
    )
    return pairs.selectExpr(
        "pair_id",
        *shape_cols,
        "CASE WHEN a_cols = b_rows THEN 'ok' WHEN a_cols != b_rows THEN 'mismatch' ELSE 'missing_side' END AS verdict",
        "if(verdict = 'ok', n, NULL) AS multiplications",
    )


def check_shapes(cells: DataFrame) -> DataFrame:
    """Return each pair's shapes, their compatibility (``verdict``) and the number of scalar ``multiplications``."""
    return _validate_pair_shapes(_compute_band_stats(cells, BAND_WIDTH))


def multiply_pairs(
    cells: DataFrame, band_width: int = BAND_WIDTH, tile_side: int = TILE_SIDE
) -> tuple[DataFrame, DataFrame]:
    """Multiply matrix ``a`` by matrix ``b`` for every pair. Return the product cells and the invalid pairs.

    The inner dimension is split into bands, and each band into a grid of tiles that grows with the band's
    density. A sparse band stays in one tile with no replication; a dense band is distributed across
    the cluster. Integer overflow raises an error regardless of ANSI mode.
    """
    band_stats = materialize(_compute_band_stats(cells, band_width))
    shape_checks = _validate_pair_shapes(band_stats)
    invalid_pairs = shape_checks.filter("verdict != 'ok'").drop("multiplications")
    grids = band_stats.filter("multiplications > 0").selectExpr(
        "pair_id",
        "band",
        f"ceil(a_cells / {tile_side}) AS tile_rows",
        f"ceil(b_cells / {tile_side}) AS tile_cols",
    )
    valid_cells = lookup_join(
        _assign_bands(cells, band_width),
        invalid_pairs.select("pair_id"),
        "pair_id",
        "left_anti",
    )

    # Replicate each cell of a across one row of the tile grid, and each cell of b across one column.
    replicated = lookup_join(
        valid_cells, grids, ["pair_id", "band"], "inner"
    ).selectExpr(
        "*",
        "pmod(xxhash64(outer), if(is_a, tile_rows, tile_cols)) AS own",
        "explode(sequence(0, if(is_a, tile_cols, tile_rows) - 1)) AS other",
    )
    tile_key = ["pair_id", "band", "tile_row", "tile_col"]
    factors = (
        replicated.selectExpr(
            "*", "if(is_a, own, other) AS tile_row", "if(is_a, other, own) AS tile_col"
        )
        .repartition(get_shuffle_partitions(cells), *tile_key)
        .groupBy(*tile_key, "inner")
        .agg(
            F.expr(
                "collect_list(struct(outer AS i, v AS a)) FILTER (WHERE is_a) AS a_column"
            ),
            F.expr(
                "collect_list(struct(outer AS j, v AS b)) FILTER (WHERE NOT is_a) AS b_row"
            ),
        )
    )
    terms = factors.selectExpr("pair_id", "b_row", "inline(a_column)").selectExpr(
        "pair_id", "i", "a", "inline(b_row)"
    )
    overflow = "raise_error(concat('Overflow in the product of matrix pair ', pair_id))"
    total = F.expr(
        f"coalesce(try_sum(coalesce(try_multiply(a, b), {overflow})), {overflow}) AS v"
    )
    return terms.groupBy("pair_id", "i", "j").agg(total), invalid_pairs


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiply two matrices of ``(i, j, v)`` cells. Raise ``ValueError`` if their shapes are incompatible."""
    cells = a.selectExpr("'a' AS side", "i", "j", "v").union(
        b.selectExpr("'b'", "i", "j", "v")
    )
    product, invalid_pairs = multiply_pairs(cells.withColumn("pair_id", F.lit(0)))
    if invalid := invalid_pairs.first():
        raise ValueError(
            f"Cannot multiply {invalid.a_rows} x {invalid.a_cols} by {invalid.b_rows} x {invalid.b_cols}"
        )
    return product.drop("pair_id")


def gram_matrix(rows: DataFrame, column: str) -> DataFrame:
    """Return the Gram matrix ``X.T @ X`` as ``(i, j, v)``, for a tall ``X`` whose rows are arrays in ``column``.

    Null, non-finite and missing entries are treated as zero. Each task uses BLAS to accumulate one
    partial Gram matrix over its own rows, and Spark sums the partial matrices element-wise.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            lengths = batch[0].value_lengths().fill_null(0).to_numpy()
            width = max(len(total), lengths.max(initial=0))
            block = np.zeros((len(lengths), width))
            block[np.arange(width) < lengths[:, None]] = (
                batch[0].flatten().to_numpy(zero_copy_only=False)
            )
            block[~np.isfinite(block)] = 0
            total = np.pad(total, (0, width - len(total))) + block.T @ block
        i, j = np.indices(total.shape, dtype=np.int32)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    partials = rows.select(column).mapInArrow(
        compute_partial_gram, "i int, j int, v double"
    )
    return partials.groupBy("i", "j").agg(F.sum("v").alias("v"))
