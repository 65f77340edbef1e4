import pytest

from chatshelf.cli import JOBS, STREAMS, main
from chatshelf.models.user_rating import MEMBERS_SCHEMA, FactorSettings, UserRatingModel
from chatshelf.sources.versions import read_published_table
from chatshelf.streaming.ratings import BookMeans
from tests.helpers import make_df, collect_rows, write_table

# A synthetic chat export.
EXPORT_CSV = """id,channel,author,author_id,content,created_at,pinned,mentions,attachments
1,general,ann,7,Я читал книги,2024-01-01 06:00,False,[],[]
"""


def test_list_includes_all_jobs_and_streams(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in [*JOBS, *STREAMS])


def test_import_and_run_with_option_override(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV, encoding="utf-8")
    main(["import-messages", f"{tmp_path}/export.csv", "--data", f"{tmp_path}/data"])
    main(
        [
            "run",
            "hourly_activity",
            "--data",
            f"{tmp_path}/data",
            "--output",
            str(tmp_path),
            "--set",
            "min_words=2",
        ]
    )
    assert collect_rows(
        read_published_table(spark, f"{tmp_path}/results/hourly_activity")
    ) == [("ann", 9, 1)]


def test_sessions_can_be_prepared_from_chat_export_alone(spark, tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV, encoding="utf-8")
    data_args = ["--data", str(tmp_path)]
    main(["import-messages", f"{tmp_path}/export.csv", *data_args])
    main(["import-stop-words", "russian", "english", *data_args])
    main(["run", "analyze_vocabulary", *data_args, "--output", str(tmp_path)])
    main(
        [
            "run",
            "prepare_sessions",
            *data_args,
            "--output",
            str(tmp_path),
            "--set",
            "min_words=3",
        ]
    )
    assert (
        read_published_table(spark, f"{tmp_path}/results/prepare_sessions")
        .first()
        .content
        == "читать книга"
    )


def test_unknown_option_is_rejected(tmp_path):
    with pytest.raises(SystemExit, match="min_wrods"):
        main(
            ["run", "hourly_activity", "--data", str(tmp_path), "--set", "min_wrods=2"]
        )


def test_stream_resumes_after_restart(spark, tmp_path):
    for user, rating in ((1, 4), (2, 7)):
        write_table(
            tmp_path / "arrivals", "ratings", [(user, 9, rating)], f"part-{user}"
        )
        main(
            [
                "stream",
                "book_means",
                "--arrivals",
                f"{tmp_path}/arrivals",
                "--output",
                f"{tmp_path}/means",
            ]
        )
    assert collect_rows(BookMeans(spark, f"{tmp_path}/means").result()) == [(9, 5.5, 2)]


def test_check_fails_when_mae_exceeds_threshold(spark, tmp_path):
    UserRatingModel(6.0, make_df(spark, [], MEMBERS_SCHEMA), FactorSettings()).save(
        f"{tmp_path}/model"
    )
    (tmp_path / "test.csv").write_text("user,book,rating\n1,1,8\n")
    command = [
        "check",
        "user",
        "--model",
        f"{tmp_path}/model",
        "--test-csv",
        f"{tmp_path}/test.csv",
    ]
    main([*command, "--set", "max_mae=2.0"])
    with pytest.raises(SystemExit, match="not accurate enough"):
        main(command)
