"""Fixtures that provide directories of corpus tables."""

import io
import os
import pickle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from tests.llm import corpus

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def _write(output_dir, documents, benchmark, pages):
    tables = {
        "documents": corpus.table(documents),
        "benchmark": pa.Table.from_pylist(benchmark, BENCHMARK_SCHEMA),
        "pages": pa.Table.from_pylist(pages, PAGES_SCHEMA),
    }
    for name, table in tables.items():
        for column_name in corpus.CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column_name, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _ImportCheckingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "eventsieve"
        ), f"a task would have to import {module}.{name}"
        # Stub out broadcast variables, since only a real executor can resolve them by ID.
        return (
            int if module == Broadcast.__module__ else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def tasks_need_no_installed_package(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def dumps_with_import_check(serializer, task):
        _ImportCheckingUnpickler(
            io.BytesIO(pickled := original_dumps(serializer, task))
        ).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write tables with edge-case rows and extra columns with conflicting names, and return their directory."""
    leaked_item = {
        "item_id": 1,
        "text": " ".join(corpus.split_words(corpus.generate_text(12, 128))[30:60]),
    }
    benchmark = [
        leaked_item,
        leaked_item,
        {"item_id": 2, "text": None},
        {"item_id": None, "text": ""},
    ]
    page = {
        "page_id": 1,
        "url": "https://example.org/",
        "html": "<nav>Home</nav><article><p>Some text.</p></article>",
    }
    pages = [
        page,
        page,
        {"page_id": None, "url": None, "html": None},
        {"page_id": 2, "url": "", "html": ""},
    ]
    return _write(
        tmp_path_factory.mktemp("odd_corpus"),
        corpus.make_edge_case_documents(),
        benchmark,
        pages,
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write(tmp_path_factory.mktemp("empty_corpus"), [], [], [])


@pytest.fixture(scope="session")
def sample_corpus_dir(sample_dir):
    """Return the directory of a sample corpus with a few hundred realistic documents."""
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(
    scope="session", params=["odd_corpus_dir", "sample_corpus_dir", "empty_corpus_dir"]
)
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no folder of tokenizers"
    )
