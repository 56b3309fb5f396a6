"""End-to-end CLI tests, from plain text input files to saved results."""

import pytest

from tablelearn import cli
from tablelearn.sources.tables import read_table
from tests import odd_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.QUERIES.keys()


def test_query_command_writes_result(spark, run, odd_dir, tmp_path):
    run(f"query flowers_load --data {odd_dir} --output ~")
    for name in ("result", "flowers"):
        assert read_table(spark, f"{tmp_path}/{name}").count() == len(
            odd_tables.TABLES["flowers"]
        )


def test_recommend_and_suggest_with_saved_model(run, tmp_path, capsys):
    ratings = (
        f"{user}::{movie}::{movie}" for user in range(30) for movie in range(1, 5)
    )
    (tmp_path / "ratings.txt").write_text("\n".join(ratings))
    (tmp_path / "mine.txt").write_text("3::1::0\n3::4::0\n3::2::5\n")
    (tmp_path / "titles.txt").write_text("1::Dull::Drama\n4::Splendid::Drama\n")
    run(
        "recommend --ratings ~/ratings.txt --personal ~/mine.txt --movies ~/titles.txt "
        "--output ~/out --search folds --ranks 2 --iterations 1 2 --top 1"
    )
    stdout = capsys.readouterr().out
    assert "Splendid" in stdout and "Dull" not in stdout

    (tmp_path / "later.txt").write_text("3::1::0\n3::4::5\n")
    run(
        "suggest --model ~/out/model --personal ~/later.txt --movies ~/titles.txt --output ~/later"
    )
    stdout = capsys.readouterr().out
    assert "Dull" in stdout and "Splendid" not in stdout


def test_train_publish_replay_and_score(spark, run, tmp_path):
    (tmp_path / "train.txt").write_text(
        "\n".join(odd_tables.generate_stay_lines(150, seed=1))
    )
    (tmp_path / "test.txt").write_text(
        "\n".join([*odd_tables.generate_stay_lines(9, seed=2), "1 2 3"])
    )
    run(
        "train --train ~/train.txt --test ~/test.txt --output ~/training --model ~/model"
    )
    run("publish --lines ~/test.txt --topic ~/topic")
    run(
        "replay --lines ~/test.txt --topic ~/topic --output ~/replay --batch-size 5 --speedup 99"
    )
    run("score --topic ~/topic --model ~/model --output ~/scorer --catch-up --quiet")
    outcome_counts_df = (
        spark.read.parquet(f"{tmp_path}/scorer/rows").groupBy("outcome").count()
    )
    assert collect_sorted_rows(outcome_counts_df) == [("rejected", 2), ("scored", 18)]


def test_classify_and_identify_with_saved_network(spark, run, tmp_path):
    lines = (f"{size},{size},{size},{size},kind {size}" for size in [1, 2, 3] * 50)
    (tmp_path / "flowers.csv").write_text("\n".join(lines))
    run("classify --flowers ~/flowers.csv --output ~/out")
    summary = read_table(spark, f"{tmp_path}/out/reports/summary").first()
    assert (summary.n_weights, summary.test_accuracy) == (1795, 1)

    (tmp_path / "new.csv").write_text("3,3,3,3\n1,1,1\n1,1,1,1\n")
    run("identify --flowers ~/new.csv --model ~/out/model --output ~/new")
    predictions_df = read_table(spark, f"{tmp_path}/new/predictions")
    assert collect_sorted_rows(
        predictions_df.select("sample_id", "predicted_species")
    ) == [(1, "kind 3"), (3, "kind 1")]
    assert (
        read_table(spark, f"{tmp_path}/new/quarantine/flowers").first().sample_id == 2
    )


def test_user_errors_exit_with_message_instead_of_traceback(run, capsys):
    with pytest.raises(SystemExit, match="holds no complete network model"):
        run("identify --flowers ~/new.csv --model ~/absent --output ~/out")
    with pytest.raises(SystemExit):
        run("suggest --model ~/m --personal ~/p --movies ~/t --output ~/out --top 0")
    assert "--top: '0' is not a positive whole number" in capsys.readouterr().err
