"""Byte-level BPE encoding and decoding of text DataFrames, using a vocabulary in tiktoken's rank format."""

import base64
import re
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appgauge.llm.arrays import counts_to_offsets
from appgauge.llm.tasks import add_columns, add_text_columns
from appgauge.llm.transducer import Transducer, Utf8Decoder

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 64 << 20
_CHUNK_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 1 << 14
# Letters and digits assigned after Unicode 16.0. tiktoken only supports up to 16.0, so it treats them as symbols.
_NEWER_UNICODE_RANGES = (
    "՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱꭬-꭭"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
# Check the overall range first so that most characters skip the individual range comparisons.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)


@dataclass(frozen=True)
class Vocabulary:
    """Rank file contents (one Base64-encoded token and its rank per line) and the pre-tokenization pattern."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a rank file from any file system that Spark supports."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.getFileStatus(hadoop_path).getLen() > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary.")
        stream = fs.open(hadoop_path)
        try:
            return cls(bytes(stream.readAllBytes()), pattern)
        finally:
            stream.close()

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its rank, which is also its token ID."""
        fields = self.rank_file.split()
        return {
            base64.b64decode(token): int(rank)
            for token, rank in zip(fields[::2], fields[1::2], strict=True)
        }


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full text into a `token_ids` column, without special tokens. Null or empty text yields no tokens.

    The split pattern uses the Unicode 16.0 definitions of letters and digits, matching tiktoken.
    """
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    encode_texts = partial(_encode_texts, vocabulary=vocabulary_bc)
    return add_text_columns(
        docs_df, "token_ids array<int>", encode_texts, piece_bytes=_CHUNK_BYTES
    )


def decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded_text` column.

    A null array decodes to an empty string. Null IDs, unknown IDs and invalid UTF-8 bytes decode to U+FFFD.
    """
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.coalesce(F.col("token_ids"), F.array())
    return add_columns(
        docs_df,
        "decoded_text string",
        partial(_decode_token_lists, vocabulary=vocabulary_bc),
        [ids],
        1 << 18,
    )


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one step, also adding `ids_sha256`, a hash of the IDs as 32-bit little-endian integers."""
    vocabulary_bc = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "token_ids array<int>, ids_sha256 string, decoded_text string"
    return add_text_columns(
        docs_df,
        schema,
        partial(_round_trip_texts, vocabulary=vocabulary_bc),
        piece_bytes=_CHUNK_BYTES,
    )


class _Encoder:
    """Pre-tokenizes texts and encodes each distinct piece with the transducer."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks()
        self._transducer = Transducer(ranks)
        self._pattern = regex.compile(vocabulary.pattern)
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ids = pa.array(
            [[rank] for rank in ranks.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        pieces_by_text = [
            pa.array(self._split(text.decode(errors="replace")), pa.large_binary())
            for text in texts
        ]
        pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
        # A piece found in the vocabulary maps directly to that token, even if no sequence of merges produces it.
        exact_match_ids = self._token_ids.take(
            pc.index_in(pieces.dictionary, self._tokens)
        )
        ids = pc.coalesce(
            exact_match_ids, self._transducer.encode(pieces.dictionary)
        ).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(counts_to_offsets(list(map(len, pieces_by_text)))),
            ids.values,
        )

    def _split(self, text: str) -> list[str]:
        masked, num_replaced = (
            (text, 0)
            if text.isascii()
            else _NEWER_UNICODE_PATTERN.subn("\N{REPLACEMENT CHARACTER}", text)
        )
        if num_replaced:
            return [
                text[match.start() : match.end()]
                for match in self._pattern.finditer(masked)
            ]
        return self._pattern.findall(text, concurrent=False)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    """Return the encoder, cached per Python worker so that later tasks reuse the automaton states already built."""
    return _Encoder(vocabulary)


@lru_cache(maxsize=1)
def _tokens_by_id(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup array from token ID to bytes. The last entry is the fallback for out-of-vocabulary IDs."""
    tokens = {rank: token for token, rank in vocabulary.ranks().items()}
    return pa.array(
        [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)],
        pa.large_binary(),
    )


def _encode_texts(texts: list[bytes], vocabulary: Broadcast) -> list[pa.Array]:
    return [_get_encoder(vocabulary.value).encode(texts)]


def _decode_token_lists(lists: pa.ListArray, vocabulary: Broadcast) -> list[list[str]]:
    tokens = _tokens_by_id(vocabulary.value)
    ids = lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
    )
    _, byte_offsets, data = token_bytes.buffers()
    byte_offsets, data = np.frombuffer(byte_offsets, np.int64), data.to_pybytes()
    row_offsets = counts_to_offsets(lists.value_lengths().to_numpy()).tolist()
    decoder = Utf8Decoder()
    texts = []
    for row_start, row_end in zip(row_offsets, row_offsets[1:]):
        chunk_offsets = byte_offsets[
            [*range(row_start, row_end, _TOKEN_BATCH_SIZE), row_end]
        ]
        chunks = (
            data[start:end] for start, end in zip(chunk_offsets, chunk_offsets[1:])
        )
        texts.append("".join([*map(decoder.feed, chunks), decoder.finish()]))
    return [texts]


def _round_trip_texts(texts: list[bytes], vocabulary: Broadcast) -> list:
    (token_lists,) = _encode_texts(texts, vocabulary)
    digests = [
        sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in token_lists
    ]
    return [token_lists, digests, *_decode_token_lists(token_lists, vocabulary)]
