"""Check each operator's peak memory on a very long synthetic text against its documented per-task limit."""

import multiprocessing
import re
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from tickmood.llm.arrays import Ragged
from tickmood.llm.periodic_runs import RunRule, analyse_runs
from tickmood.llm.piece_model import PieceModel
from tickmood.llm.quality import term_weights
from tickmood.llm.quality_rules import QualityRules, evaluate_quality_rules
from tickmood.llm.tokens import DocumentEncoder, tokenizer_file
from tickmood.llm.words import shingle_sets

STATUS = Path("/proc/self/status")
TEXT_BYTES, WORD_BYTES = 24_000_000, 2_000_000

pytestmark = pytest.mark.skipif(
    not STATUS.exists(), reason="a process's peak memory is read from /proc"
)


def make_token_encoder(name):
    return DocumentEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), end_id=0
    ).encode


def piece_encoder():
    model = PieceModel(Path(tokenizer_file("piece_bpe_32k.model")).read_bytes())
    return lambda texts: model.encode(Ragged.of_bytes(texts))


# Step name -> (factory, input file name, documented memory limit as a multiple of the input size).
STEPS = {
    "shingles": (
        lambda: lambda texts: shingle_sets(Ragged.of_bytes(texts), 5),
        "text",
        15,
    ),
    "quality terms": (lambda: term_weights, "text", 15),
    "quality rules": (
        lambda: lambda texts: evaluate_quality_rules(texts, QualityRules()),
        "text",
        15,
    ),
    "periodic runs": (lambda: lambda texts: analyse_runs(texts, RunRule()), "text", 20),
    "byte-level ids": (lambda: make_token_encoder("byte_bpe_50k.json"), "text", 10),
    "word-level ids": (lambda: make_token_encoder("word_bpe_49k.json"), "text", 10),
    "ids of one word": (lambda: make_token_encoder("byte_bpe_50k.json"), "word", 100),
    "pieces": (piece_encoder, "text", 25),
}


def read_memory_bytes(metric):
    return 1024 * int(re.search(rf"{metric}:\s+(\d+)", STATUS.read_text())[1])


def growth(name, folder):
    """Return the peak memory a step adds to this process, as a multiple of its input size."""
    factory, input_file, _ = STEPS[name]
    step = factory()
    content = Path(folder, input_file).read_bytes()
    step(pa.array([generate_text(0, 50)]))
    texts = pa.array([content]).cast(pa.string())
    baseline_rss = read_memory_bytes("VmRSS")
    step(texts)
    return (read_memory_bytes("VmHWM") - baseline_rss) / len(content)


@pytest.fixture(scope="module")
def growths(tmp_path_factory):
    """Run each step in a fresh process to isolate its peak memory, including native library allocations."""
    folder = tmp_path_factory.mktemp("long")
    paragraphs = [generate_text(seed, 200) for seed in range(997)]
    text = "\n".join(f"{i} {paragraphs[i**2 % 997]}" for i in range(TEXT_BYTES // 1000))
    (folder / "text").write_text(
        text.encode()[:TEXT_BYTES].decode(errors="ignore"), encoding="utf-8"
    )
    (folder / "word").write_text(
        re.sub("[^a-z]", "", text[: 2 * WORD_BYTES])[:WORD_BYTES]
    )
    with ProcessPoolExecutor(
        4, multiprocessing.get_context("spawn"), max_tasks_per_child=1
    ) as pool:
        yield {name: pool.submit(growth, name, str(folder)) for name in STEPS}


@pytest.mark.parametrize("name", STEPS)
def test_long_text_stays_within_documented_memory_limit(growths, name):
    assert 1 < growths[name].result() <= STEPS[name][2]
