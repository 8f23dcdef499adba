"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "rank",
    "digest",
    "size",
    "score",
    "words",
    "fingerprint",
    "odd.name",
)


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text) or (id, text, source) tuples, plus `CONFLICTING_COLUMNS`."""
    ids, texts, sources = (
        zip(*[(*row, "web")[:3] for row in rows]) if rows else ((), (), ())
    )
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(sources, pa.string()),
            **{
                name: pa.array([name] * len(ids), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def generate_text(seed, num_words=120):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "di",
        "en",
        "fa",
        "lo",
        "mi",
        "nu",
        "ré",
        "ta",
        "vo",
    ]
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        syllable_counts = rng.choices([1, 2, 3], k=length)
        sentence = [
            "".join(rng.choices(syllables, k=count)) for count in syllable_counts
        ]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= length
    return "".join(sentences).strip()


def read_sample_table(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def to_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )
