"""Production settings shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from homelake.llm.mixing import MixPlan, cyclic_weights, plan_mix
from homelake.llm.packing import HarmonicPacker, pack_documents
from homelake.llm.tokenizing import ID_BYTES

DEDUP_KEEP_STRATEGY = "largest"

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.0
MAX_EPOCHS = 3

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048

N_SHARDS = 8
MIN_REVISIT_BYTES = 1000
TOXIC_SCORE = 0.7


def source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return each piece with its position in a sequence and a checksum of the token ids stored there.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, HarmonicPacker(SEQUENCE_TOKENS)
    )
    return sequences.select(
        "sequence_id", "size_class", "input_ids", inline("pieces")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substr(input_ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "row_no",
    )
