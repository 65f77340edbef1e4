import pytest

from chatshelf.models.user_rating import UserRatingModel
from chatshelf.plans.definitions import sql_definition
from chatshelf.plans.rating_run import rating_release_run
from chatshelf.sources.csv_files import write_csv
from chatshelf.sources.tables import read_table
from chatshelf.sources.versions import VersionedFolder
from tests.helpers import collect_rows, run_sql

COUNTS_SQL = f"""
WITH books_split AS ({sql_definition("book_training_table")}), ratings_split AS ({sql_definition("split_ratings")}),
catalog AS ({sql_definition("clean_books")})
SELECT 'book', count(*) FILTER (split_name = 'train'), count(*) FILTER (split_name = 'test'),
    (SELECT count(*) FROM catalog)
FROM books_split
UNION ALL
SELECT 'user', count(*) FILTER (split_name = 'train'), count(*) FILTER (split_name = 'test'), (
    SELECT count(DISTINCT (user_id, book_id))
    FROM ratings SEMI JOIN catalog USING (book_id) ANTI JOIN ratings_split USING (user_id, book_id)
    WHERE rating = 0 AND user_id IS NOT NULL
)
FROM ratings_split
"""


def test_resumed_run_reuses_models_and_rejected_models_are_not_released(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for table_name in ("books", "ratings"):
        write_csv(
            read_table(spark, awkward_dir, table_name), f"{tmp_path}/{table_name}"
        )

    def run_release(max_mae):
        paths = (
            f"{tmp_path}/books",
            f"{tmp_path}/ratings",
            awkward_dir,
            f"{tmp_path}/out",
        )
        return sorted(
            rating_release_run(
                spark, *paths, max_book_mae=max_mae, max_user_mae=max_mae
            ).collect()
        )

    def count_versions(step):
        return [
            len(VersionedFolder(spark, f"{tmp_path}/out/{model}/{step}").history())
            for model in ("book", "user")
        ]

    def simulate_crash(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(UserRatingModel, "predict", simulate_crash)
        run_release(9.0)
    report = run_release(9.0)
    assert [(*row[:3], row.n_scored) for row in report] == sorted(
        collect_rows(run_sql(awkward_dir, COUNTS_SQL))
    )
    assert all(row.released for row in report) and run_release(9.0) == report
    assert count_versions("candidate") == count_versions("released") == [1, 1]

    assert [(row.released, row.n_scored) for row in run_release(0.01)] == [
        (False, 0),
        (False, 0),
    ]
    assert count_versions("candidate") == [2, 2] and count_versions(
        "released"
    ) == count_versions("scores") == [1, 1]
