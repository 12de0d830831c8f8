"""SentencePiece BPE encoding by suffix-array matching, and decoding.

Text is cut into units wherever two neighbouring bytes stand together in no piece, so that no piece
can cross a cut, and each distinct unit is encoded once. The units are laid end to end in one byte
array, its suffixes are sorted, and every vocabulary piece is looked up by binary search: the
suffixes that start with it form one range. Each occurrence is an edge from its start to its end.

Relaxing the edges by position picks the pieces. BPE has exactly one right last piece at every
position: the one that would not have merged, in part or whole, with the piece chosen before it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketlake.llm.arrow_text import ragged, text_bytes

SPACE, NEVER = 0x20, np.int64(1) << 40
KNOWN_UNITS = 1 << 18   # encoded units a task remembers before it starts afresh
INDEX_BYTES = 1 << 19   # text indexed at once; a longer unit is indexed alone and whole


class PieceModel:
    """Vocabulary tables of a SentencePiece BPE model with byte fallback, read from its file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int32)
        pieces: dict[bytes, int] = {}
        self.text = [b""] * size
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                self.text[i] = piece.replace("▁", " ").encode()
                pieces[self.text[i]] = i
        if not self.byte_ids.any() or b" " not in pieces:
            raise ValueError("the model must be BPE with byte fallback")
        self.space = pieces[b" "]
        # Pieces of several spaces merge after all others, so runs of spaces are settled last.
        self.space_pieces = {len(p): i for p, i in pieces.items() if not p.strip(b" ")}
        words = {p: i for p, i in pieces.items() if p.strip(b" ") or p == b" "}
        if any(b" " in p[1:] for p in words):
            raise ValueError("pieces that span several words are not supported")
        self.joined = np.zeros((256, 256), bool)
        for p in pieces:
            self.joined[list(p[:-1]), list(p[1:])] = True
        self.words = sorted(words)
        self.word_ids = np.array([words[p] for p in self.words], np.int32)
        # Merge order: characters exist from the start, other pieces from their rank on.
        score = np.array([model.get_score(i) for i in range(size)])
        self.time = np.unique(-score, return_inverse=True)[1].astype(np.int64) + 1
        for p, i in words.items():
            if len(p.decode()) == 1:
                self.time[i] = 0
        self._merges(words)

    def _merges(self, words: dict[bytes, int]) -> None:
        """Every pair of pieces that makes a piece, and the pair each piece is last merged from."""
        self.left, self.right = np.arange(len(self.text)), np.arange(len(self.text))
        pairs = {}
        for p, i in words.items():
            for k in range(1, len(p)):
                a, b = words.get(p[:k]), words.get(p[k:])
                if a is not None and b is not None:
                    pairs[a, b] = i
        for p, i in words.items():
            symbols = [words[c.encode()] for c in p.decode()]
            while len(symbols) > 2:
                k = min(range(len(symbols) - 1),
                        key=lambda k: (self.time[pairs[x]] if (x := (symbols[k], symbols[k + 1])) in pairs else NEVER))
                symbols[k:k + 2] = [pairs[symbols[k], symbols[k + 1]]]
            if len(symbols) == 2:
                self.left[i], self.right[i] = symbols
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.pair_times = np.append(self.time[list(pairs.values())][order], NEVER)
        self.may_merge = np.zeros(1 << 22, bool)
        self.may_merge[self._slot(keys >> 32, keys & 0xFFFFFFFF)] = True

    @staticmethod
    def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 40503 + b * 2654435) & ((1 << 22) - 1)

    def _merge_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.full(len(a), NEVER)
        some = np.flatnonzero(self.may_merge[self._slot(a, b)])
        keys = a[some] << 32 | b[some]
        at = np.searchsorted(self.pair_keys, keys)
        out[some] = np.where(self.pair_keys[at] == keys, self.pair_times[at], NEVER)
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether neighbours ``a`` and ``b`` stay apart.

        Going back in time, the later of the two pieces at the border is undone into its parts. They
        would have merged if some such pair makes a piece before either was merged further; on a tie
        the leftmost merge comes first.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        good = np.ones(len(a), bool)
        live, until = np.arange(len(a)), np.full(len(a), 2 * NEVER)
        while len(live):
            stay = 2 * self._merge_time(a, b) >= until
            good[live[~stay]] = False
            stay &= (self.time[a] > 0) | (self.time[b] > 0)
            live, a, b = live[stay], a[stay], b[stay]
            undo_left = self.time[a] > self.time[b]
            until = np.where(undo_left, 2 * self.time[a], 2 * self.time[b] + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    @lru_cache(maxsize=1024)
    def space_run(self, length: int) -> tuple[int, ...]:
        """Pieces of a run of single spaces: neighbours merge from the left while they make a piece."""
        run = [1] * length
        while True:
            k = next((k for k in range(len(run) - 1) if run[k] + run[k + 1] in self.space_pieces), None)
            if k is None:
                return tuple(self.space_pieces[n] for n in run)
            run[k:k + 2] = [run[k] + run[k + 1]]


def suffix_ranges(data: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array of ``data`` and, for each piece, the range of suffixes that start with it.

    Suffixes are sorted by their first bytes, doubling the width until it covers the longest piece.
    """
    width, longest = 8, max(map(len, pieces))
    chunks = -(-longest // width)
    padded = np.concatenate((data, np.zeros(width * (chunks + 1), np.uint8))).astype(np.uint64)
    head = np.zeros(len(data) + width * chunks, np.uint64)
    for k in range(width):
        head |= padded[k:k + len(head)] << np.uint64(56 - 8 * k)
    key, span = head[:len(data)], width
    order = np.argsort(key)
    while span < longest:
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        after = np.zeros(len(data), np.int64)
        after[:max(len(data) - span, 0)] = rank[span:] + 1
        key, span = rank << 32 | after, span * 2
        order = np.argsort(key)
    bounds = []
    for fill in (b"\x00", b"\xff"):
        want = np.frombuffer(b"".join(p.ljust(width * chunks, fill) for p in pieces), ">u8").reshape(-1, chunks)
        lo, hi = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(data), np.int64)
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            at = order[np.minimum(mid, len(data) - 1)]
            below, equal = np.zeros(len(pieces), bool), np.ones(len(pieces), bool)
            for c in range(chunks):
                have = head[at + width * c]
                below |= equal & (have < want[:, c])
                equal &= have == want[:, c]
            lo, hi = np.where(open_ & below, mid + 1, lo), np.where(open_ & ~below, mid, hi)
        bounds.append(lo)
    return order, *bounds


def encode_units(model: PieceModel, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all units end to end, and each unit's offset in them."""
    data, offsets = text_bytes(units)
    n = len(data)
    if not n:
        return np.empty(0, np.int32), np.zeros(len(units) + 1, np.int64)
    order, lows, highs = suffix_ranges(data, model.words)
    counts = highs - lows
    starts = order[ragged(lows, counts)]
    lengths = np.repeat(np.array([len(p) for p in model.words]), counts)
    ids = np.repeat(model.word_ids, counts)
    unit_of = np.repeat(np.arange(len(units)), np.diff(offsets))
    inside = starts + lengths <= offsets[unit_of[starts] + 1]
    starts, lengths, ids = starts[inside], lengths[inside], ids[inside]
    # Characters without a piece become edges of their own (id -1), written as bytes.
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    known = np.zeros(n, bool)
    known[starts[model.time[ids] == 0]] = True
    unknown = lead[~known[lead]]
    char_ends = np.append(lead[1:], n)[~known[lead]]
    starts = np.concatenate((starts, unknown))
    ids = np.concatenate((ids, np.full(len(unknown), -1, np.int32)))
    ends = np.concatenate((starts[:len(lengths)] + lengths, char_ends))
    # Relax by end position within the unit, for all units at once.
    step = ends - offsets[unit_of[starts]]
    by = np.argsort(step.astype(np.min_scalar_type(int(step.max()))), kind="stable")
    starts, ends, ids, step = starts[by], ends[by], ids[by], step[by]
    chosen, came_from = np.full(n + 1, -3, np.int32), np.zeros(n + 1, np.int64)
    cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    is_head = np.zeros(n + 1, bool)
    is_head[offsets] = True
    for lo, hi in zip(cuts, cuts[1:]):
        s, e, t = starts[lo:hi], ends[lo:hi], ids[lo:hi]
        before = chosen[s]
        free = is_head[s] | (t == -1) & (before != -3) | (before == -1)
        maybe = np.flatnonzero(~free & (before >= 0))
        free[maybe] = model.apart(before[maybe], t[maybe])
        chosen_now = np.flatnonzero(free)
        chosen[e[chosen_now]], came_from[e[chosen_now]] = t[chosen_now], s[chosen_now]
    return _walk_back(model, data, offsets, chosen, came_from)


def _walk_back(model, data, offsets, chosen, came_from):
    """Follow the chosen edges from each unit's end to its start."""
    on_path = np.zeros(len(data) + 1, bool)
    at, heads = offsets[1:][np.diff(offsets) > 0], offsets[:-1][np.diff(offsets) > 0]
    while len(at):
        on_path[at] = True
        at = came_from[at]
        going = at > heads
        at, heads = at[going], heads[going]
    ends = np.flatnonzero(on_path)
    ids, sizes = chosen[ends], np.ones(len(ends), np.int64)
    raw = ids == -1
    sizes[raw] = (ends - came_from[ends])[raw]
    out = np.repeat(ids, sizes)
    out[np.repeat(raw, sizes)] = model.byte_ids[data[ragged(came_from[ends][raw], sizes[raw])]]
    total = np.concatenate(([0], np.cumsum(sizes)))
    bounds = total[np.searchsorted(ends, offsets, side="right")]
    return _merge_spaces(model, data, offsets, out, bounds)


def _merge_spaces(model, data, offsets, ids, bounds):
    """Settle runs of several spaces, which only occur at the start of a unit."""
    heads = offsets[:-1][np.diff(offsets) > 1]
    wide = np.flatnonzero(np.diff(offsets) > 1)[(data[heads] == SPACE) & (data[heads + 1] == SPACE)]
    if not len(wide):
        return ids, bounds
    pieces, sizes, last = [], np.diff(bounds), 0
    for k in wide.tolist():
        lo, hi = bounds[k], bounds[k + 1]
        others = np.flatnonzero(ids[lo:hi] != model.space)
        run = int(others[0]) if len(others) else int(hi - lo)
        merged = model.space_run(run)
        pieces += [ids[last:lo], np.array(merged, np.int32)]
        last = lo + run
        sizes[k] += len(merged) - run
    return np.concatenate([*pieces, ids[last:]]), np.concatenate(([0], np.cumsum(sizes)))


class UnitEncoder:
    """Encodes units and remembers their ids, so that a task encodes a frequent unit once."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self):
        self.units, self.ids = pa.array([], pa.string()), np.empty(0, np.int32)
        self.offsets = np.zeros(1, np.int64)

    def __call__(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        new = units.filter(pc.invert(pc.is_in(units, value_set=self.units)))
        if len(self.units) + len(new) > KNOWN_UNITS:
            self._forget()
            new = units
        ids, sizes = [self.ids], [np.diff(self.offsets)]
        group = np.cumsum(pc.binary_length(new).to_numpy(zero_copy_only=False), dtype=np.int64) // INDEX_BYTES
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for lo, hi in zip(cuts, cuts[1:]):
            part, offsets = encode_units(self.model, new.slice(lo, hi - lo))
            ids.append(part)
            sizes.append(np.diff(offsets))
        self.units = pa.concat_arrays([self.units, new])
        self.ids = np.concatenate(ids)
        self.offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        at = pc.index_in(units, value_set=self.units).to_numpy(zero_copy_only=False)
        sizes = np.diff(self.offsets)[at]
        return self.ids[ragged(self.offsets[at], sizes)], np.concatenate(([0], np.cumsum(sizes)))


def split_units(model: PieceModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Units of all texts (each with the leading space the model adds), and each text's first unit."""
    spaced = pc.binary_join_element_wise(pa.scalar(""), pc.fill_null(texts, ""), " ")
    spaced = pc.if_else(pc.equal(spaced, " "), "", spaced)
    data, offsets = text_bytes(spaced)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    head = np.ones(len(data), bool)
    head[1:] = ~model.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    head[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(head)
    bounds = np.append(starts, len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return units, np.searchsorted(starts, offsets)


def encode_texts(encoder: UnitEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and each text's offset in them."""
    units, first = split_units(encoder.model, texts)
    coded = units.dictionary_encode()
    ids, offsets = encoder(coded.dictionary)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)[codes]
    total = np.concatenate(([0], np.cumsum(sizes)))
    return ids[ragged(offsets[codes], sizes)], total[first]


def decode_ids(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Texts of the id runs between ``offsets``, without the leading space the model added."""
    sizes = np.array([len(t) for t in model.text], np.int64)
    table = np.frombuffer(b"".join(model.text), np.uint8)
    at = np.cumsum(sizes) - sizes
    data = table[ragged(at[ids], sizes[ids])]
    total = np.concatenate(([0], np.cumsum(sizes[ids])))[offsets]
    texts = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(data))
    return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
