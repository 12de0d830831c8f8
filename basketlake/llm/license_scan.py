"""License scan: finds license wording in texts by matching marked-up templates.

A template is license wording in which ``[[ ... ]]`` encloses words that may be missing and
``{{n}}`` stands for up to ``n`` words that may be replaced, such as a name or a version. Each
template is compiled to an automaton over words; text is accepted where all mandatory wording
follows exactly, so a condition added to the wording or changed in it leaves no label. Words are
runs of digits, letters a-z (A-Z lower-cased) and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlake.llm.arrow_text import lean, slices, text_bytes, word_spans
from basketlake.llm.license_texts import TEMPLATES
from basketlake.session import table_path

# Short phrases that name a license, with the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SCHEMA = ("doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
          "labels string, score double")


@dataclass
class TokenAutomaton:
    """States of a template: each has the words it accepts next, and states reached for free."""

    label: str
    steps: list[dict[bytes | None, int]] = field(default_factory=lambda: [{}])
    free: list[set[int]] = field(default_factory=lambda: [set()])

    def _state(self) -> int:
        self.steps.append({})
        self.free.append(set())
        return len(self.steps) - 1

    @classmethod
    def compile(cls, template: str, label: str) -> "TokenAutomaton":
        out, at, opened = cls(label), 0, []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[0-9a-z\x80-\U0010ffff]+", template.lower()):
            if token == "[[":
                opened.append(at)
            elif token == "]]":
                out.free[opened.pop()].add(at)
            elif token.startswith("{{"):
                skipped = [at]
                for _ in range(int(token[2:-2])):
                    nxt = out._state()
                    out.steps[at][None] = at = nxt
                    skipped.append(at)
                at = out._state()
                for state in skipped:
                    out.free[state].add(at)
            else:
                nxt = out._state()
                out.steps[at][token.encode()] = nxt
                at = nxt
        out.last = at
        return out

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.free[todo.pop()] - states:
                states.add(state)
                todo.append(state)
        return states

    def longest(self, words: Iterator[bytes]) -> int:
        """Number of words in the longest accepted run from the first word on; 0 if none."""
        states, found = self.reach({0}), 0
        for count, word in enumerate(words, 1):
            states = self.reach({nxt for s in states for w, nxt in self.steps[s].items() if w is None or w == word})
            if not states:
                break
            if self.last in states:
                found = count
        return found


def _prefix_codes(words: Iterable[bytes]) -> np.ndarray:
    return np.unique([int.from_bytes(w[:2].ljust(2, b" "), "little") for w in words]).astype(np.uint16)


class LicenseScanner:
    """Scans the texts of Arrow batches; built once per task."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        self.automata = [(TokenAutomaton.compile(t, label), base)
                         for group, base in ((phrases, True), (templates, False)) for t, label in group.items()]
        self.by_word: dict[bytes, list] = {}
        for automaton, base in self.automata:
            for state in automaton.reach({0}):
                for word in automaton.steps[state]:
                    self.by_word.setdefault(word, []).append((automaton, base))
        if None in self.by_word:
            raise ValueError("a template must begin with fixed wording")
        self.codes = _prefix_codes(self.by_word)

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            raw, offsets = text_bytes(batch.column("text"))
            text = raw.tobytes().lower()
            data = np.frombuffer(text, np.uint8)
            starts, ends = word_spans(WORD_BYTE[data], offsets)
            first = np.searchsorted(starts, offsets)
            padded = np.append(data, np.uint8(32)).astype(np.uint16)
            second = np.where(ends - starts > 1, padded[np.minimum(starts + 1, len(data))], np.uint16(32))
            likely = np.flatnonzero(np.isin(padded[starts] | (second << np.uint16(8)), self.codes))
            found: dict[int, list] = {}
            for k in likely.tolist():
                candidates = self.by_word.get(text[starts[k]:ends[k]])
                if candidates:
                    doc = int(np.searchsorted(offsets, starts[k], side="right")) - 1
                    for automaton, base in candidates:
                        words = (text[starts[j]:ends[j]] for j in range(k, first[doc + 1]))
                        if length := automaton.longest(words):
                            found.setdefault(doc, []).append((k - int(first[doc]), length, automaton.label, base))
            yield self._rows(batch.column("doc_id"), np.diff(first), found)

    @staticmethod
    def _rows(ids: pa.Array, n_words: np.ndarray, found: dict[int, list]) -> pa.RecordBatch:
        columns = {name: [] for name in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")}
        for doc, words in enumerate(n_words.tolist()):
            matches = found.get(doc, [])
            base = [m for m in matches if m[3]]
            covered = {word for at, length, _, _ in matches for word in range(at, at + length)}
            columns["n_base"].append(len(base))
            columns["first_word"].append(min((m[0] for m in base), default=None))
            columns["last_word"].append(max((m[0] for m in base), default=None))
            columns["base_labels"].append(",".join(sorted({m[2] for m in base})))
            columns["labels"].append(",".join(sorted({m[2] for m in matches})))
            columns["score"].append(len(covered) / words if words else 0.0)
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
        arrays = [pa.array(v, kind) for v, kind in zip(columns.values(), kinds)]
        return pa.RecordBatch.from_arrays([ids, pa.array(n_words, pa.int64()), *arrays],
                                          ["doc_id", "n_words", *columns])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License evidence of every document.

    ``n_base``, ``first_word`` and ``last_word`` count and place the ``phrases`` (start word, from 0);
    ``base_labels`` are their labels, and ``labels`` adds those of the ``templates``, both distinct,
    sorted and comma-joined. ``score`` is the share of the text's words inside license wording.
    A null or empty text has no words, no labels and score 0. Columns other than ``doc_id`` and
    ``text`` are ignored, and repeated rows give repeated results.
    """
    def scan(batches):
        yield from LicenseScanner(phrases, templates)(batches)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(lean(scan), SCHEMA)


def scan_document_licenses(spark, source_dir: str) -> DataFrame:
    """License evidence of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(table_path(source_dir, "documents")))
