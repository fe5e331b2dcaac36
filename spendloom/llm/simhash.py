"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits (Charikar, 2002).

The similarity search runs on distinct fingerprints only, so a group of exact duplicates costs the same as one document.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from spendloom.functions.common import ColumnOrName
from spendloom.llm.hamming import BITS, build_hamming_edges, unpack_bits
from spendloom.llm.rows import wrap_rows, unwrap_rows
from spendloom.llm.workers import apply_arrow_udf, iter_utf8_texts
from spendloom.operators.components import connected_components
from spendloom.operators.dedup import deduplicate
from spendloom.operators.joins import lookup, with_group_totals
from spendloom.sources.scratch import stage

SHINGLE_SEED = 42
SHINGLES_PER_STEP = 65_535


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: each bit is set if more than half of the XXH64 shingle hashes set it.

    A shingle is a space-joined word n-gram with ASCII letters lowercased; every occurrence counts. A text shorter
    than ``shingle_words`` forms a single shingle. Null texts and texts with no words have the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_arrow_udf(
        partial(_fingerprint_batch, shingle_words=shingle_words), "long", text
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all its ids are. Texts with no words form one group.
    """
    fingerprints = stage(_fingerprint_documents(documents, shingle_words)).rows
    members = with_group_totals(
        _cluster_fingerprints(fingerprints, radius),
        ["component"],
        F.min("first").alias("leader"),
    )
    grouped = lookup(
        fingerprints, members.select("fingerprint", "leader"), "fingerprint"
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group: the one with the smallest ``doc_id``.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    components = _cluster_fingerprints(
        _fingerprint_documents(documents, shingle_words), radius
    )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("identity")
    )
    # Match the join key types exactly so that the join reuses the deduplication shuffle.
    row_key = _row_key().cast(representatives.schema["identity"].dataType)
    wrapped = wrap_rows(
        documents, identity=row_key, row_hash=xxhash64(to_json(struct("*")))
    )
    return unwrap_rows(
        deduplicate(wrapped, ["identity"], ["row_hash"]).join(
            representatives, "identity", "semi"
        )
    )


def _row_key() -> Column:
    """Build a key that sorts by ``doc_id``, nulls last, and distinguishes duplicate ids by text hash."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    return documents.select(
        _row_key().alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )


def _cluster_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest row key (``first``) and its connected ``component``."""
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    ).rows
    components = connected_components(
        build_hamming_edges(distinct.select("fingerprint"), radius)
    )
    labelled = lookup(distinct, components, {"fingerprint": "node"})
    return stage(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    ).rows


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(iter_utf8_texts(texts)):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
        )
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            bit_counts += unpack_bits(hashes[start : start + SHINGLES_PER_STEP]).sum(
                axis=0, dtype=np.uint16
            )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
