"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut where a space follows something else; no piece of the supported models
reaches across such a cut, so every word can be encoded by itself and each distinct word
is encoded once. All new words of a batch are merged together: one flat array of symbols,
the best pair rank of each word by a segmented minimum, all leftmost pairs of that rank
merged at once, and the array compacted, until no word has a pair left.

Supported models: BPE with byte fallback, identity normalisation, a dummy prefix, extra
spaces kept, at most 65,536 pieces, and no piece with a space after another character.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparkwright.llm.symbols import flat_bytes, gather, text_chunks
from sparkwright.llm.words import WordCodes

SPACE = "▁"
_NONE = np.int64(1) << 40
_LOADED: dict[int, PieceModel] = {}


class PieceModel:
    """The vocabulary of a SentencePiece BPE model as lookup arrays."""

    def __init__(self, proto: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(proto)
        spec, norm = model.trainer_spec, model.normalizer_spec
        if spec.model_type != 2 or not spec.byte_fallback or norm.precompiled_charsmap \
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or len(model.pieces) > 1 << 16:
            raise ValueError("unsupported SentencePiece model: see the module's docstring")
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 1}
        if any(p.type in (4, 5) for p in model.pieces) or any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("unsupported pieces: user-defined, unused or with an inner space")
        symbols = dict(normal)
        for piece in normal:
            for char in piece:
                symbols.setdefault(char, len(model.pieces) + len(symbols))
        worth = {score: rank for rank, score in enumerate(sorted({p.score for p in model.pieces}, reverse=True))}
        pairs = {(symbols[piece[:cut]] << 24) | symbols[piece[cut:]]: (worth[model.pieces[i].score], i)
                 for piece, i in normal.items() for cut in range(1, len(piece))
                 if piece[:cut] in symbols and piece[cut:] in symbols}
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in self.pair_keys.tolist()] + [_NONE], dtype=np.int64)
        self.pair_ids = np.array([pairs[k][1] for k in self.pair_keys.tolist()] + [0], dtype=np.int64)
        #: Symbol of every code point; one without a piece gets a negative number.
        self.of_char = -1 - np.arange(0x110000, dtype=np.int64)
        for char, i in symbols.items():
            if len(char) == 1:
                self.of_char[ord(char)] = i
        self.of_char[0x20] = self.of_char[ord(SPACE)]
        self.char_of = {i: ord(c) for c, i in symbols.items() if i >= len(model.pieces)}
        self.n_pieces = len(model.pieces)
        of_byte = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.of_byte = np.array([of_byte[b] for b in range(256)], dtype=np.int64)
        texts = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace(SPACE, " ").encode()
                 if p.type == 1 else b"" for p in model.pieces]
        self.bytes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.byte_offsets = np.cumsum([0, *map(len, texts)])
        self.words = WordCodes(self.merge, most=300_000)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the pair table; the last row stands for pairs that don't merge."""
        key = (left << 24) | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), at, len(self.pair_keys))

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the given words end to end, and how many each word has."""
        n = len(starts)
        if not n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        sizes = ends - starts
        flat = np.concatenate([data[s:e] for s, e in zip(starts.tolist(), ends.tolist(), strict=True)])
        points = np.frombuffer(flat.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        lead = (flat & 0xC0) != 0x80
        word = np.repeat(np.arange(n), sizes)[lead]
        symbol = self.of_char[points]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        pair = self._follow(symbol, word)
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            rank = self.pair_ranks[pair]
            best = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(word)))
            if (best == _NONE).any():
                over = np.repeat(best == _NONE, length)
                done.append((word[over], symbol[over]))
                word, symbol, pair, rank = word[~over], symbol[~over], pair[~over], rank[~over]
                best, length = best[best != _NONE], length[best != _NONE]
                if not len(symbol):
                    break
            at = self._leftmost(rank == np.repeat(best, length))
            at = self._safe(at, symbol, word, pair, rank)
            symbol[at] = self.pair_ids[pair[at]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbol), dtype=bool)
            changed[at] = True
            symbol, word, pair, changed = symbol[keep], word[keep], pair[keep], changed[keep]
            again = np.flatnonzero(changed | np.append(changed[1:], False))
            pair[again] = self._follow(symbol, word, again)
        word, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return self._ids(word[order], symbol[order], n)

    def _follow(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Pair-table row of the symbols at ``at`` (all by default) with those after them."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        row = self._pair(symbol[at], symbol[after])
        return np.where((after > at) & (word[after] == word[at]), row, len(self.pair_keys))

    @staticmethod
    def _leftmost(chosen: np.ndarray) -> np.ndarray:
        """Of neighbouring candidates, which overlap, the first, third, fifth and so on."""
        at = np.flatnonzero(chosen)
        index = np.arange(len(at))
        begins = np.append(True, at[1:] != at[:-1] + 1)
        return at[(index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0]

    def _safe(self, at: np.ndarray, symbol: np.ndarray, word: np.ndarray, pair: np.ndarray,
              rank: np.ndarray) -> np.ndarray:
        """Leave later merges of a word for another round if an earlier one makes a better pair."""
        own = word[at]
        later = np.append(False, own[1:] == own[:-1])
        if not later.any():
            return at
        made = self.pair_ids[pair[at]]
        left = np.maximum(at - 1, 0)
        before = np.where(later & (np.append(-9, at[:-1]) == at - 2), np.append(0, made[:-1]), symbol[left])
        right = np.minimum(at + 2, len(symbol) - 1)
        ranks = np.minimum(
            np.where((left < at) & (word[left] == own), self.pair_ranks[self._pair(before, made)], _NONE),
            np.where((right == at + 2) & (word[right] == own), self.pair_ranks[self._pair(made, symbol[right])], _NONE))
        better = (ranks < rank[at]).astype(np.int64)
        total = np.cumsum(better) - better
        first = np.maximum.accumulate(np.where(later, 0, np.arange(len(at))))
        return at[total == total[first]]

    def _ids(self, word: np.ndarray, symbol: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.n_pieces))
        if len(odd):
            points = [self.char_of[s] if s >= 0 else -1 - s for s in symbol[odd].tolist()]
            coded = [chr(p).encode() for p in points]
            counts = np.ones(len(symbol), dtype=np.int64)
            counts[odd] = [len(c) for c in coded]
            first = (np.cumsum(counts) - counts)[odd]
            symbol, word = np.repeat(symbol, counts), np.repeat(word, counts)
            slots = np.concatenate([np.arange(f, f + len(c)) for f, c in zip(first.tolist(), coded, strict=True)])
            symbol[slots] = self.of_byte[np.frombuffer(b"".join(coded), dtype=np.uint8)]
        return symbol, np.bincount(word, minlength=n)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids start (and the end).

        ``data`` holds the UTF-8 bytes of the texts, in which a space symbol stands as a space.
        """
        full = np.diff(starts) > 0
        begin = starts[:-1][full]
        data = np.insert(data, begin, 0x20)  # the dummy prefix
        shifted = starts + np.append(0, np.cumsum(full))
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[shifted[:-1][full]] = True
        first = np.flatnonzero(cut)
        ids, counts = self.words.codes(data, first, np.append(first[1:], len(data)))
        before = np.append(0, np.cumsum(counts))
        return ids, before[np.searchsorted(first, shifted)]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts end to end and where each starts; the dummy prefix is gone."""
        data, counts = gather(self.bytes, self.byte_offsets, ids.astype(np.int64))
        at = np.append(0, np.cumsum(counts))[starts]
        first = at[:-1][np.diff(at) > 0]
        drop = first[data[first] == 0x20]
        return np.delete(data, drop), at - np.searchsorted(drop, at)


def load_model(proto: bytes) -> PieceModel:
    """The model for these bytes, built once per Python process."""
    key = hash(proto)
    if key not in _LOADED:
        _LOADED[key] = PieceModel(proto)
    return _LOADED[key]


def _decimal_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    texts = [b"%d," % i for i in range(n)]
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])


def encode_documents(docs: DataFrame, model_path: str, digests: bool = False) -> DataFrame:
    """Encode every whole ``text`` and decode it again.

    Returns ``doc_id``, ``n_tokens`` and either ``ids`` (array of int) and ``decoded``
    (string), or with ``digests`` their SHA-256: ``ids_sha256`` of the decimal ids joined
    by commas, ``decoded_sha256`` of the decoded text. A null or empty text has no tokens
    and decodes to an empty text; repeated rows give repeated results; other columns are
    left out. The model file is read by the driver and sent to the executors (under 1 MB).
    """
    with open(model_path, "rb") as file:
        proto = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        import pyarrow.compute as pc

        model = load_model(proto.value)
        digits = _decimal_table(model.n_pieces) if digests else None
        for rows, _, _ in text_chunks(batches):
            data, starts = flat_bytes(pc.replace_substring(rows.column("text"), SPACE, " "))
            ids, at = model.encode(data, starts)
            text, text_at = model.decode(ids, at)
            out = {"doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.diff(at), pa.int64())}
            if digests:
                decimal, counts = gather(*digits, ids.astype(np.int64))
                ends = np.append(0, np.cumsum(counts))[at]
                out["ids_sha256"] = pa.array([hashlib.sha256(decimal[a : max(a, b - 1)]).hexdigest()
                                              for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.string())
                out["decoded_sha256"] = pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in
                                                  zip(text_at[:-1].tolist(), text_at[1:].tolist(), strict=True)], pa.string())
            else:
                out["ids"] = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                out["decoded"] = pa.array([text[a:b].tobytes().decode() for a, b in
                                           zip(text_at[:-1].tolist(), text_at[1:].tolist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_pydict(out)
        model.words.clear()

    columns = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, n_tokens long, {columns}")
