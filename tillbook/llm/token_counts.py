"""Count BPE tokens without fully tokenizing the text.

Most pre-tokens in ordinary text encode to a single token. These are precomputed once, before any
text is read, by running the tokenizer's own merges on each vocabulary entry: vocabulary membership
is not enough, since the merges may not produce that entry. Tasks count those pre-tokens with a set
lookup and only run merges on the rest. No shuffle is needed.
"""

import json
import os
from collections.abc import Callable, Iterator, Set
from functools import lru_cache
from itertools import filterfalse
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.columns import utf8

# The pre-tokenization pattern used by byte-level tokenizers.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_ALPHABET)}
_MERGE_CACHE_SIZE = 1 << 18
_MAX_CACHED_LENGTH = 64
_CHUNK_CHARACTERS = 1 << 16
_WORD_END = regex.compile(r"(?<=\p{L})\s")
# SentencePiece encodes a space as U+2581. Its pre-tokens are words with their leading spaces.
_SPACED_WORD = regex.compile("▁+[^▁]*|[^▁]+")
_SPACED_WORD_END = regex.compile("(?<=[^▁])▁")
# Protobuf keeps the last value of a field, so appending this normalizer_spec to a model clears
# precompiled_charsmap, add_dummy_prefix and remove_extra_whitespaces.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def count_tokens(
    documents: DataFrame, tokenizer_file: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add or replace ``n_tokens``, the number of BPE tokens in each ``text``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a ``sentencepiece`` ``.model`` file in
    ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. Executors do
    not need a copy. Counts match the library's, without added special tokens, truncation or
    padding. A literal special token in the text therefore counts as one token with ``tokenizers``,
    and as plain text with ``sentencepiece``. Null or empty text has zero tokens, long text is
    counted in full, and duplicate rows are counted independently. An empty input returns no rows.
    """
    path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    if path.suffix == ".model":
        counter_cls, find_single_tokens, definition = (
            SentencePieceCounter,
            whole_pieces,
            path.read_bytes(),
        )
    else:
        counter_cls, find_single_tokens, definition = (
            TokenCounter,
            whole_tokens,
            path.read_text(encoding="utf-8"),
        )
    # Safe to broadcast: a tokenizer's size depends only on its vocabulary.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (definition, find_single_tokens(definition))
    )

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_cls(*tokenizer_broadcast.value)
        for batch in batches:
            texts = (text.as_py().decode(errors="replace") for text in batch)
            yield pa.array([counter.count(text) for text in texts], pa.int64())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the count.
    return documents.withColumn(
        "n_tokens", token_count.asNondeterministic()(utf8("text"))
    )


def whole_tokens(definition: str) -> frozenset[str]:
    """Return the pre-tokens that merge into a single token, in the vocabulary's encoding."""
    config = json.loads(definition)
    if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
        raise ValueError("only BPE tokenizers without dropout can be counted")
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
    if any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    ):
        raise ValueError("added tokens must match exactly as they are spelled")
    model = Tokenizer.from_str(definition).model
    suffix = config["model"].get("end_of_word_suffix") or ""
    candidates = {token.removesuffix(suffix) for token in config["model"]["vocab"]}
    return frozenset(piece for piece in candidates if len(model.tokenize(piece)) == 1)


class TokenCounter:
    """Per-task token counter for a ``tokenizers`` BPE model."""

    def __init__(self, definition: str, single_tokens: frozenset[str]):
        self._tokenizer = Tokenizer.from_str(definition)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        tokenize = self._tokenizer.model.tokenize
        self._count_spelled = _make_cached_counter(single_tokens, tokenize)

        # The library spends most of its time tracking offsets. If it only splits on the byte-level
        # pattern, split here instead and byte-level encode only the pieces that need merging.
        pre_tokenizer = self._tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        self._byte_level = uses_byte_level_regex and not (
            pre_tokenizer.add_prefix_space or self._tokenizer.normalizer
        )
        self._pattern = regex.compile(_BYTE_LEVEL_SPLIT)
        self._count_raw = _make_cached_counter(
            set(map(_decode_byte_level, single_tokens)),
            lambda raw: tokenize(_encode_byte_level(raw)),
        )
        self._agreed: set[str] = set()

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count_part, filter(None, parts)))

    def _count_part(self, text: str) -> int:
        if self._byte_level and self._splits_alike(text):
            chunks = _split_into_chunks(text, _WORD_END)
            return sum(
                self._count_raw(self._pattern.findall(chunk)) for chunk in chunks
            )
        return self._count_spelled(self._library_split(text))

    def _library_split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _splits_alike(self, text: str) -> bool:
        """Check that the local regex and the library classify each character the same way.

        They may use different Unicode versions.
        """
        for character in set(text) - self._agreed:
            probe = "a{0}a 1{0}1 !{0}! {0}{0}a".format(character)
            if list(
                map(_encode_byte_level, self._pattern.findall(probe))
            ) != self._library_split(probe):
                return False
            self._agreed.add(character)
        return True


def whole_pieces(model: bytes) -> frozenset[str]:
    """Return the words that a SentencePiece model encodes as a single token.

    SentencePiece runs merges over the whole text, which is equivalent to merging word by word as
    long as no piece crosses a word boundary.
    """
    processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
    pieces = set(map(processor.id_to_piece, range(processor.vocab_size())))
    if "▁" not in pieces or any(map(_SPACED_WORD_END.search, pieces)):
        raise ValueError("only models whose pieces stay within words can be counted")
    return frozenset(piece for piece in pieces if len(processor.encode(piece)) == 1)


class SentencePieceCounter:
    """Per-task token counter for a SentencePiece model."""

    def __init__(self, model: bytes, single_tokens: frozenset[str]):
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        processor = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        self._count_words = _make_cached_counter(single_tokens, processor.encode)

    def count(self, text: str) -> int:
        chunks = _split_into_chunks(self._normalize(text), _SPACED_WORD_END)
        return sum(self._count_words(_SPACED_WORD.findall(chunk)) for chunk in chunks)


def _make_cached_counter(
    single_tokens: Set[str], tokenize: Callable[[str], list]
) -> Callable[[list[str]], int]:
    """Build a token counter for lists of pre-tokens, with an LRU cache for those needing merges."""
    cached_count = lru_cache(_MERGE_CACHE_SIZE)(lambda piece: len(tokenize(piece)))

    def count(pieces: list[str]) -> int:
        remaining = list(filterfalse(single_tokens.__contains__, pieces))
        # In scripts without spaces a pre-token can be a whole page, which is not worth caching.
        counts = [
            cached_count(p) if len(p) <= _MAX_CACHED_LENGTH else len(tokenize(p))
            for p in remaining
        ]
        return len(pieces) - len(remaining) + sum(counts)

    return count


def _split_into_chunks(text: str, boundary: "regex.Pattern") -> Iterator[str]:
    """Chunk a long text at pre-token boundaries to avoid holding all its pre-tokens in memory."""
    start = 0
    while word_end := boundary.search(text, start + _CHUNK_CHARACTERS):
        yield text[start : word_end.start()]
        start = word_end.start()
    yield text[start:]


def _encode_byte_level(raw: str) -> str:
    return raw.encode().decode("latin-1").translate(_ALPHABET)


def _decode_byte_level(piece: str) -> str:
    """Decode a byte-level token. Partial characters become surrogates, which never match text."""
    data = piece.translate(_CHAR_TO_BYTE).encode("latin-1", errors="replace")
    return data.decode(errors="surrogateescape")
