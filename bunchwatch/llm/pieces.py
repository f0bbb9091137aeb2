"""SentencePiece encoding and decoding of DataFrame columns, without a shuffle.

The model file is read on the driver and sent to the executors, each of which compiles it once.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bunchwatch.llm.batches import with_arrow_columns
from bunchwatch.llm.piece_model import parse_model
from bunchwatch.llm.ragged import Ragged
from bunchwatch.llm.transducer import decoder_of, encoder_of


def encode_pieces(
    docs: DataFrame, model_path: str | Path, verify: bool = False
) -> DataFrame:
    """Encode each full ``text`` into token ``ids``, overwriting any existing column of that name.

    Null texts yield null and empty texts yield an empty array. Rows are encoded independently. With
    ``verify``, the same task decodes the ids, and ``lossless`` flags texts that round-trip exactly.
    """
    model_bytes = _read_model(model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_batch(model_bytes, texts)
        return (
            [ids, pc.equal(_decode_batch(model_bytes, ids), texts).fill_null(True)]
            if verify
            else [ids]
        )

    return with_arrow_columns(
        docs, encode, "ids array<int>" + (", lossless boolean" if verify else "")
    )


def decode_pieces(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, overwriting any existing column of that name.

    Null arrays yield null. Control pieces are skipped, null or out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes decode to U+FFFD.
    """
    model_bytes = _read_model(model_path)
    return with_arrow_columns(
        df, lambda ids: [_decode_batch(model_bytes, ids)], "decoded string", "ids"
    )


def _encode_batch(model_bytes: bytes, texts: pa.Array) -> pa.Array:
    ids = encoder_of(model_bytes).encode(texts)
    id_lists = Ragged(ids.values.view(np.int32), ids.offsets).to_lists()
    return (
        pc.if_else(texts.is_valid(), id_lists, None) if texts.null_count else id_lists
    )


def _decode_batch(model_bytes: bytes, ids: pa.Array) -> pa.Array:
    texts = pa.array(decoder_of(model_bytes).decode(Ragged.of_lists(ids)), pa.string())
    return pc.if_else(ids.is_valid(), texts, None)


def _read_model(model_path: str | Path) -> bytes:
    """Read and validate the model file, so an unsupported model fails before any task runs."""
    model_bytes = Path(model_path).read_bytes()
    parse_model(model_bytes)
    return model_bytes
