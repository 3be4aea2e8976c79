"""Steps over the texts of a task."""

from types import SimpleNamespace

import pyarrow as pa
import pytest

from marketlens.llm import near_duplicates, packing, substring_dedup
from marketlens.llm.token_ids import default_tokenizer

STEPS = {
    "signatures": lambda: near_duplicates._signatures(80),
    "anchors": lambda: substring_dedup._mark(100),
    "token pieces": lambda: packing._pieces(default_tokenizer(), 4096, False),
}


@pytest.mark.parametrize("name", STEPS)
def test_a_step_returns_unused_memory_when_it_ends(monkeypatch, name):
    returned = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: returned.append(name)))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a few words " * 20]})
    rows = STEPS[name]()(iter([batch]))
    assert next(rows).num_rows and not returned
    assert not list(rows) and returned == [name]
