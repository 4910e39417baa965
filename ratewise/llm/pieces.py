"""Encode texts with a merge-type SentencePiece model, and decode ids.

Greedy merging gives every prefix of a text the same tokens that the prefix has in the whole text,
up to the last one.  So a table that stores the last token of each prefix holds the whole encoding.
An automaton reports the pieces that end at a position, and the one that belongs there is the only
one that stays apart from the last token of the prefix before it.  The ids are then read backwards.

A piece never joins a space that follows another character, so texts are cut there and each distinct
span is encoded once per worker (see ``spans``).
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.spans import SpanMemo, encoded_slices, space_starts, tidied

SPACE = "▁"
REMEMBERED_PAIRS = 300_000
_PROBE = "ﬁ  ①"


def piece_bytes(source: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id stands for in a decoded text."""
    texts = []
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        texts.append(bytes([int(piece[3:5], 16)]) if source.is_byte(i) else b"" if source.is_control(i)
                     else " ⁇ ".encode() if source.is_unknown(i) else piece.replace(SPACE, " ").encode())
    return texts


class PrefixTable:
    """Encoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        if source.normalize(_PROBE) != SPACE + _PROBE.replace(" ", SPACE):
            raise ValueError("only models that leave the text as it is, with a space put before it, can be used")
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not source.is_control(i) and not source.is_unknown(i):
                self.ids[piece], self.scores[piece] = i, source.get_score(i)
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids) or not all(self.bytes):
            raise ValueError("the model joins characters across spaces, or lacks byte pieces")
        self.characters = {p for p in self.ids if len(p) == 1}
        self.histories: dict[str, list[tuple[float, str, str]] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.history(piece) is not None:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

    def history(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Merges that build a piece: score, and the first and last part after each; None if it can't arise."""
        if piece not in self.histories:
            parts, steps = list(piece), [(0.0, piece[0], piece[-1])]
            while len(parts) > 1:
                score, at = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                                 if a + b in self.scores), default=(None, 0))
                if score is None:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
                steps.append((score, parts[0], parts[-1]))
            self.histories[piece] = steps if len(parts) == 1 else None
        return self.histories[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether the text left + right is encoded as exactly these two pieces."""
        known = self.apart.get((left, right))
        if known is None:
            a, b, i, j, scores = self.history(left), self.history(right), 0, 0, self.scores
            known = True
            while known:
                joined = scores.get(a[i][2] + b[j][1])
                next_a = a[i + 1][0] if i + 1 < len(a) else None
                next_b = b[j + 1][0] if j + 1 < len(b) else None
                if joined is not None and (next_a is None or joined > next_a) and (next_b is None or joined >= next_b):
                    known = False
                elif next_a is None and next_b is None:
                    break
                elif next_b is None or next_a is not None and next_a >= next_b:
                    i += 1
                else:
                    j += 1
            if len(self.apart) > REMEMBERED_PAIRS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as U+2581; characters without a piece become bytes."""
        if self.characters.issuperset(text):
            return self._encode_known(text)
        found: list[int] = []
        for known, run in groupby(text, self.characters.__contains__):
            if known:
                found += self._encode_known("".join(run))
            else:
                found += [self.bytes[b] for b in "".join(run).encode("utf-8", "replace")]
        return found

    def _encode_known(self, text: str) -> list[int]:
        last: list[str | None] = [None] * (len(text) + 1)
        last[0] = ""
        known, apart = self.apart, self.stay_apart
        for end, piece in self.automaton.iter(text):
            if last[end + 1] is None:
                before = last[end + 1 - len(piece)]
                if not before or (before, piece) in known and known[before, piece] or apart(before, piece):
                    last[end + 1] = piece
        found, at = [], len(text)
        while at:
            piece = last[at]
            found.append(self.ids[piece])
            at -= len(piece)
        return found[::-1]

    def encode_spans(self, spans: list[bytes]) -> list[list[int]]:
        return [self.encode(s.decode("utf-8", "replace").replace(" ", SPACE)) for s in spans]


@lru_cache(maxsize=1)
def _memo(model: bytes) -> SpanMemo:
    return SpanMemo(PrefixTable(model).encode_spans)


def _cut(part):
    """Spans begin at runs of spaces, and before and after line ends."""
    starts, data = space_starts(part), part.data
    line = data == 10
    if len(data) > 3:  # U+2581 in a text is a space as well
        after = np.flatnonzero((data[:-3] == 0xE2) & (data[1:-2] == 0x96) & (data[2:-1] == 0x81)) + 3
        starts[np.setdiff1d(after, part.bounds)] = False
    starts |= line
    starts[1:] |= line[:-1]
    begin = np.flatnonzero(starts)
    return begin, np.append(begin[1:], len(part.data))


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with each text's ids, without begin and end ids.

    The ids are those of the SentencePiece library.  Null and empty texts have no ids.  Rows are
    encoded each by itself, so repeated rows get equal ids.  ``ids`` must be a new column name.
    """
    if ids in docs.columns:
        raise ValueError(f"column {ids} exists already")
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [f"c{i}" for i in range(len(docs.columns))]
    renamed, at = docs.toDF(*names), docs.columns.index(text)

    def encode(batches):
        memo = _memo(model.value)
        for batch in tidied(batches):
            column = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
            full = pc.greater(pc.binary_length(column), 0)
            space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            column = pc.binary_join_element_wise(pc.if_else(full, space, nothing), column, nothing)
            for part, found, sizes in encoded_slices(column, memo, _cut):
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found))
                own = batch.slice(part.first_row, part.rows)
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*names, "ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in renamed.schema)
    return renamed.mapInArrow(encode, f"{schema}, ids array<int>").toDF(*docs.columns, ids)


def decode_ids(docs: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text`` decoded from a column of ids; null ids give null.

    Byte pieces are put together to characters, and bytes that form none become U+FFFD each.
    An id outside the vocabulary raises an error.
    """
    if text in docs.columns:
        raise ValueError(f"column {text} exists already")
    shared = docs.sparkSession.sparkContext.broadcast(
        piece_bytes(sentencepiece.SentencePieceProcessor(model_file=model_file)))
    names = [f"c{i}" for i in range(len(docs.columns))]
    renamed, at = docs.toDF(*names), docs.columns.index(ids)

    def decode(batches):
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                own = batch.slice(first, 500)
                column = own.column(at)
                found = pc.take(pieces, column.flatten())
                sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                joined = pc.binary_join(pa.ListArray.from_arrays(offsets, found), b"")
                joined = pc.replace_substring_regex(joined, r"\A ", "", max_replacements=1)
                try:
                    joined = joined.cast(pa.string())
                except pa.ArrowInvalid:
                    joined = pa.array([_readable(x) for x in joined.to_pylist()], pa.string())
                joined = pc.if_else(column.is_null(), pa.scalar(None, pa.string()), joined)
                yield pa.RecordBatch.from_arrays([*own.columns, joined], [*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in renamed.schema)
    return renamed.mapInArrow(decode, f"{schema}, text string").toDF(*docs.columns, text)


_VALID = re.compile(rb"[\x00-\x7f]+|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
                    rb"|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}"
                    rb"|\xf4[\x80-\x8f][\x80-\xbf]{2}|(.)", re.S)


def _readable(data: bytes) -> str:
    return _VALID.sub(lambda m: m[0] if m[1] is None else "�".encode(), data).decode()


def digests(encoded: DataFrame, *keep: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Number of ids and SHA-256 digests of the ids, written as decimals, and of the decoded text."""
    return encoded.select(*keep, F.size(ids).cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col(decoded), 256).alias("decoded_sha256"))
