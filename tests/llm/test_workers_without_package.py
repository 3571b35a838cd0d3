"""Corpus operators run on workers that can't import this package.  All texts are made up for the test."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from secondlife.llm.bpe import Tokenizer, with_token_ids
from secondlife.llm.decontaminate import contaminated_passages
from secondlife.llm.language_id import fit_languages, predict_languages
from secondlife.llm.toxicity import fit_chain, predict_toxicity
from secondlife.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
def has_package(_):
    try:
        import secondlife
    except ImportError:
        return []
    return [1]
assert not spark.sparkContext.parallelize([0], 1).mapPartitions(has_package).collect()
words = ["the old house by the river was sold again", "la vieille maison au bord du fleuve est vendue"]
rows = [(n, f"{words[n % 2]} number {n}", ["en", "fr"][n % 2], n % 2) for n in range(40)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
told = predict_languages(docs, fit_languages(docs))
assert told.filter("lang = lang_pred").count() == 40
assert predict_toxicity(docs, fit_chain(docs, ["toxic"])).count() == 40
assert contaminated_passages(docs, docs.selectExpr("doc_id as item_id", "text").limit(1)).count() > 0
assert with_token_ids(docs, Tokenizer(sys.argv[2])).filter("size(token_ids) > 0").count() == 40
print("all ran")
"""


def test_operators_run_where_the_package_is_missing(tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    root = Path(__file__).resolve().parents[2]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(root), tokenizer], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert "all ran" in done.stdout, done.stderr[-2000:]
