import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.cli import JOBS, main
from tallyhouse.llm.tables import DOCUMENTS
from tests.building import write_parquet
from tests.llm.corpora import document


@pytest.fixture
def corpus_dir(spark, folder):
    rows = [document(1, "one text"), document(2, "One text"), document(3, "another")]
    write_parquet(f"{folder}/documents.parquet", DOCUMENTS, rows)
    return folder


def test_named_job_saves_full_result(corpus_dir):
    main(["document_fingerprints", "--data", corpus_dir, "--save", f"{corpus_dir}/out"])
    first, second, third = pq.read_table(f"{corpus_dir}/out").sort_by("doc_id")[
        "fingerprint"
    ]
    assert first == second != third


def test_job_passed_directly_runs_without_name_argument(corpus_dir, capsys):
    main(["--data", corpus_dir], job=queries.shuffled_shards)
    assert "slot" in capsys.readouterr().out


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
