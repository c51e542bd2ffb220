"""Count document tokens and update the counts incrementally after edits."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import partial

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, make_valid_utf8, sort_array, struct

from quilate.errors import ConfigurationError
from quilate.functions.text import WHITE_SPACE
from quilate.llm.tables import flatten_doc
from quilate.llm.tasks import build_row_udf
from quilate.llm.text import null_to_empty
from quilate.llm.token_tree import PRE_TOKENIZER_PATTERN, TokenTree

_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_EDITS_SCHEMA = "array<struct<start: long, length: long, replacement: string>>"

# A run of a million spaces overflows the encoder's stack unless it ends the input. Split long
# leaves before the last space of each run, which belongs to the next pre-token anyway.
_LONG_LEAF_CHARS = 100_000
_BEFORE_LAST_SPACE = re.compile(
    f"(?<=[{WHITE_SPACE}])(?=[{WHITE_SPACE}][^{WHITE_SPACE}])"
)


class TokenCounter:
    """Count tokens using a byte-level BPE vocabulary from a ``.tiktoken`` rank file.

    The file is read on the driver, from ``TOKENIZER_DIR`` by default, and broadcast to the
    executors. Special tokens are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, vocab_path: str | None = None, leaf_chars: int = 256
    ) -> None:
        if leaf_chars < 1 or not (vocab_path or "TOKENIZER_DIR" in os.environ):
            raise ConfigurationError(
                "a vocabulary or TOKENIZER_DIR, and a leaf size, are needed"
            )
        path = vocab_path or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY
        )
        with open(path, "rb") as rank_file:
            self._ranks = spark.sparkContext.broadcast(rank_file.read())
        self._leaf_chars = leaf_chars

    def count(self, docs: DataFrame) -> DataFrame:
        """Tokenize each row's full ``text`` and add ``token_tree`` and ``n_tokens``.

        Null text has zero tokens. Existing columns with those two names are overwritten; all others
        are preserved. Persist the result to apply edits later.
        """
        tree = self._per_row(
            _build_token_tree, _TREE_SCHEMA, make_valid_utf8(null_to_empty("text"))
        )
        return _with_token_count(docs.withColumn("token_tree", tree))

    def apply_edits(self, docs: DataFrame) -> DataFrame:
        """Apply ``edits`` to previously counted documents, updating the text, tree and count.

        ``edits`` is an array of ``(start, length, replacement)`` with zero-based code point
        offsets. Edits apply sequentially, each to the result of the previous one, and ranges are
        clamped to the text bounds. A null length, replacement or text is treated as empty; a null
        array, edit or start is a no-op. The result drops ``edits`` and adds ``n_reencoded``, the
        number of characters re-encoded.
        """
        edited = self._per_row(
            _apply_edits,
            f"struct<text: string, token_tree: {_TREE_SCHEMA}, n_reencoded: long>",
            make_valid_utf8("text"),
            col("token_tree"),
            col("edits").cast(_EDITS_SCHEMA),
        )
        result_cols = {
            name: col("edits")[name] for name in ("text", "token_tree", "n_reencoded")
        }
        return _with_token_count(
            docs.withColumn("edits", edited).withColumns(result_cols).drop("edits")
        )

    def _per_row(self, func: Callable, return_type: str, *inputs: Column) -> Column:
        ranks, leaf_chars = self._ranks, self._leaf_chars
        return build_row_udf(
            lambda: partial(func, _load_token_counter(ranks.value), leaf_chars),
            return_type,
            *inputs,
        )


def attach_edits(docs: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Join ``(doc_id, edit_no, start, length, replacement)`` rows to documents as ``edits``.

    Edits are deduplicated and sorted by ``edit_no``, then by the remaining columns. Edits with no
    matching document are ignored.
    """
    edit = struct("edit_no", struct("start", "length", "replacement").alias("edit"))
    sorted_edits = sort_array(collect_set(edit))["edit"].alias("edits")
    nested_docs = docs.select(struct("*").alias("doc"), "doc_id")
    joined = nested_docs.join(
        edit_log.groupBy("doc_id").agg(sorted_edits), "doc_id", "left"
    )
    return flatten_doc(joined, "edits")


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", col("token_tree.tokens")[1].cast("long"))


def _load_token_counter(rank_bytes: bytes) -> Callable[[str], int]:
    fields = rank_bytes.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    encoding = tiktoken.Encoding(
        "own", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) < _LONG_LEAF_CHARS:
            return len(encoding.encode_ordinary(text))
        return sum(
            len(encoding.encode_ordinary(part))
            for part in _BEFORE_LAST_SPACE.split(text)
        )

    return count_tokens


def _build_token_tree(count: Callable[[str], int], leaf_chars: int, text: str) -> dict:
    return vars(TokenTree.of_text(text, count, leaf_chars))


def _apply_edits(
    count: Callable[[str], int],
    leaf_chars: int,
    text: str | None,
    stored: dict | None,
    edits: list[dict | None] | None,
) -> tuple[str | None, dict, int]:
    length = len(text or "")
    if stored and stored["chars"][1] == length:
        tree, n_reencoded = TokenTree(**stored), 0
    else:
        tree = TokenTree.of_text(text or "", count, leaf_chars)
        n_reencoded = length
    for edit in edits or []:
        if edit and edit["start"] is not None:
            text = text or ""
            start = min(max(edit["start"], 0), len(text))
            stop = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            text = text[:start] + (edit["replacement"] or "") + text[stop:]
            n_reencoded += tree.recount(text, start, stop, count, leaf_chars)
    return text, vars(tree), n_reencoded
