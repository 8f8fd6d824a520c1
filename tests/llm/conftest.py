import os
import sys
from pathlib import Path

import pytest

ROOT = str(Path(__file__).parents[2])
sys.path.insert(0, ROOT)
# Python workers import the library by name.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture
def documents(spark):
    """Builds documents from {doc_id: text}, with a column of a name that operators use themselves."""

    def build(texts):
        return spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, label string")

    return build
