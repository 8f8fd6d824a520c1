"""The training-set jobs: corpus tables in, labelled pre-trigger contexts out.

``build_examples`` gives one example per female/male pair (or any gender code): the lines
just before the pair's first trigger phrase (positive), or ending at a repeatable random line
when the pair never says it (negative). ``build_dataset`` balances the classes and formats
the five output fields; ``build_dataset_job`` writes them as one CSV file.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuewise.functions import comma_to_space
from cuewise.operators.corpus import (
    DEFAULT_GENDER_CODE, DEFAULT_PHRASE, FILTER_BITS, add_line_text, dialogue_turns, flag_lines, normalize_genders,
)
from cuewise.operators.sampling import downsample_negatives
from cuewise.operators.sequences import DEFAULT_LOOKBACK, DEFAULT_SEED, pair_examples
from cuewise.sources.csv_sink import read_dataset_csv, write_dataset_csv
from cuewise.sources.storage import ensure_checkpoint_dir, kept, skip_unmatched
from cuewise.sources.tables import Corpus

DATASET_COLUMNS = ["target", "pair_key", "evidence", "context_ids", "context_text"]
EXAMPLE_COLUMNS = ["pair_key", "label", "evidence", "context_ids", "context_text", "context_len"]
POSITIVE_CLASS = "pre_love"
NEGATIVE_CLASS = "neutral"


def pair_lines(corpus: Corpus, phrase: str = DEFAULT_PHRASE, gender_code: str = DEFAULT_GENDER_CODE) -> DataFrame:
    """The lines of all pairs with the given gender code, without their text (see ``add_line_text``).

    They are stored, as numbering lines and picking some of them both need all.
    """
    with skip_unmatched(corpus.utterances.sparkSession, FILTER_BITS):
        return kept(flag_lines(corpus.dialogues, corpus.utterances, corpus.speakers, gender_code, phrase), "pair-lines")


def build_examples(corpus: Corpus, *, phrase: str = DEFAULT_PHRASE,
                   gender_code: str = DEFAULT_GENDER_CODE, lookback: int = DEFAULT_LOOKBACK,
                   seed: int = DEFAULT_SEED, unit: str = "line",
                   normalize_gender: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """One example per pair with the given gender code, before class balancing.

    ``unit='line'`` uses merged lines as units; ``unit='dialogue'`` uses whole dialogues,
    ordered by their first line and then their ids. A job that has the corpus's ``pair_lines`` already
    passes them as ``lines``.
    """
    speakers = normalize_genders(corpus.speakers) if normalize_gender else corpus.speakers
    if unit == "line":
        rows = pair_lines(replace(corpus, speakers=speakers), phrase, gender_code) if lines is None else lines
        return pair_examples(rows, lookback=lookback, seed=seed, add_text=lambda kept: add_line_text(
            kept, corpus.utterances)).select(*EXAMPLE_COLUMNS)
    if unit == "dialogue":
        rows = dialogue_turns(corpus.utterances, corpus.dialogues, speakers, phrase=phrase,
                              gender_code_filter=gender_code)
        return pair_examples(rows, lookback=lookback, seed=seed, tiebreak=["line_ids"]).select(*EXAMPLE_COLUMNS)
    raise ValueError("unit must be 'line' or 'dialogue'")


def format_dataset(examples: DataFrame) -> DataFrame:
    """The five output fields: class name, key, and comma-free evidence and text."""
    return examples.select(
        F.when(F.col("label"), F.lit(POSITIVE_CLASS)).otherwise(F.lit(NEGATIVE_CLASS)).alias("target"),
        "pair_key",
        comma_to_space("evidence").alias("evidence"),
        "context_ids",
        comma_to_space("context_text").alias("context_text"),
    )


def balance_and_format(examples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return format_dataset(downsample_negatives(examples, seed=seed))


def build_dataset(corpus: Corpus, *, phrase: str = DEFAULT_PHRASE,
                  gender_code: str = DEFAULT_GENDER_CODE, lookback: int = DEFAULT_LOOKBACK,
                  seed: int = DEFAULT_SEED, unit: str = "line",
                  normalize_gender: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """The class-balanced training set (not yet written)."""
    examples = build_examples(corpus, phrase=phrase, gender_code=gender_code, lookback=lookback,
                              seed=seed, unit=unit, normalize_gender=normalize_gender, lines=lines)
    return balance_and_format(examples, seed)


def write_examples_dataset(spark: SparkSession, examples: DataFrame, output_dir: str,
                           seed: int = DEFAULT_SEED, single_file: bool = True) -> DataFrame:
    """Balance, format and write examples as one CSV file (or, with ``single_file=False``,
    one per partition); return the written rows read back.

    The examples are checkpointed first (to the session's checkpoint folder) so that the
    class counts and the sample read one materialised copy and a lost executor does not
    recompute the whole corpus lineage. All draws are keyed, so a rerun writes the same rows.
    """
    ensure_checkpoint_dir(spark)
    stable = examples.checkpoint(eager=True)
    write_dataset_csv(balance_and_format(stable, seed), output_dir, single_file=single_file)
    return read_dataset_csv(spark, output_dir)


def build_dataset_job(spark: SparkSession, utterances_path: str, dialogues_path: str,
                      speakers_path: str, output_dir: str, *, phrase: str = DEFAULT_PHRASE,
                      gender_code: str = DEFAULT_GENDER_CODE, lookback: int = DEFAULT_LOOKBACK,
                      seed: int = DEFAULT_SEED, unit: str = "line",
                      single_file: bool = True) -> DataFrame:
    """Whole job: read the three tables, build and balance the examples, replace
    ``output_dir`` with one CSV file with a header line, and return that file's rows.
    ``single_file=False`` writes the files in parallel instead."""
    corpus = Corpus.from_paths(spark, utterances_path, dialogues_path, speakers_path)
    examples = build_examples(corpus, phrase=phrase, gender_code=gender_code,
                              lookback=lookback, seed=seed, unit=unit)
    return write_examples_dataset(spark, examples, output_dir, seed, single_file)
