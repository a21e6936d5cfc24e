"""End-to-end CLI tests, from argument parsing to printed reports."""

import pytest

from tallymeans.cli import main
from tests.brute_force import read_text, write_text

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return [line.split("\t") for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_word_commands(run, tmp_path):
    text_path = write_text(tmp_path / "text", ["b a  b", "c, b a"])
    assert run("word-count", text_path, tmp_path / "pairs", "--rule", "letters") == []
    assert sorted(read_text(tmp_path / "pairs")) == ["(a,2)", "(b,3)", "(c,1)"]
    top_words = run("top-words", text_path, tmp_path / "tabs", "--limit", 2)
    assert top_words == [["place", "word", "n"], ["2", "a", "2"], ["1", "b", "3"]]


def test_clustering_commands(run, tmp_path):
    points_path = write_text(
        tmp_path / "points", ["1,a", "2,a", "3,a", "11,b", "12,b", "16,b"]
    )
    expected_centers = {"[2.0]", "[13.0]"}
    assert {
        row[1] for row in run("kmeans-sample", points_path, tmp_path / "s", 2, 1)[1:]
    } == expected_centers
    assert {
        row[4] for row in run("kmeans-auto", points_path, tmp_path / "a", 2, 1)[1:]
    } == expected_centers
    assert (
        len(
            run("kmeans-partition", points_path, tmp_path / "run", 2, 1, 0, "--seed", 7)
        )
        == 3
    )
    assert {
        row[3] for row in run("resume", tmp_path / "run", 2, 1)[-2:]
    } == expected_centers
    assert run("audit", tmp_path / "run", 2, 1)[-1][1:] == ["6", "0", "True", "0"]
    cluster_sizes = run(
        "predict", tmp_path / "run", points_path, tmp_path / "labeled", 2, 1
    )
    assert cluster_sizes[1:] == [["0", "3"], ["1", "3"]]


def test_query_command(run, spark, small_tables, tmp_path):
    run("query", "top_words", small_tables, tmp_path / "top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


@pytest.mark.parametrize(
    "arguments",
    ["", "kmeans-sample in out 3", "kmeans-sample in out 0 4", "resume run 3 four"],
)
def test_invalid_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert "usage:" in capsys.readouterr().err


def test_existing_output_or_missing_input_reports_error(tmp_path, capsys):
    assert main(["word-count", str(tmp_path), str(tmp_path)]) == 1
    assert "already exists" in capsys.readouterr().err
    assert main(["word-count", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1
    assert "does not exist" in capsys.readouterr().err
