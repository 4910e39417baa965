"""Find licence notices and evaluate licence expressions in documents.

An Aho-Corasick automaton finds known notice phrases over the words of a text, and the words that
introduce an identifier tag.  The expression behind such a tag, for example
``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``, is put in postfix order with the
shunting-yard method and evaluated: ``and`` needs the worse of its sides, ``or`` offers the better.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewise.llm.columns import kept_names
from ratewise.llm.decontamination import ALPHANUMERIC_BYTES

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further notice phrases that only add labels.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd", "bsd 3 clause license": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "altered source versions must be plainly marked as such": "zlib",
    "boost software license version 1 0": "bsl-1",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "gnu general public license version 3": "gpl-3", "gnu general public license version 2": "gpl-2",
    "gnu general public license as published by the free software foundation either version 3": "gpl-3",
    "gnu general public license as published by the free software foundation either version 2": "gpl-2",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl-3",
    "gnu free documentation license": "gfdl",
    "mozilla public license version 2": "mpl-2", "mozilla public license v 2": "mpl-2",
    "eclipse public license": "epl", "european union public licence": "eupl",
    "creative commons attribution": "cc-by", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd", "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0 universal": "cc0", "open database license": "odbl",
    "all rights reserved": "all-rights-reserved",
}

#: How freely a text under each label may be used, from 0 to 1; labels not named here count as 0.5.
FREEDOM = {"mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "isc": 1.0, "bsl-1": 1.0, "unlicense": 1.0, "cc0": 1.0, "cc-by": 0.9,
           "mpl-2": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "odbl": 0.6, "gpl-2": 0.4, "gpl-3": 0.4, "agpl-3": 0.3,
           "cc-by-nd": 0.2, "cc-by-nc": 0.1, "all-rights-reserved": 0.0}
UNKNOWN = 0.5

_TAG = " spdx license identifier "
_EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.I)
_TOKENS = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_RANK = {"or": 1, "and": 2, "with": 3}

#: Identifiers in tags begin with these; they get the labels used for phrases.
_FAMILIES = {"mit": "mit", "apache-2.0": "apache-2", "bsd": "bsd", "0bsd": "bsd", "cc0": "cc0", "cc-by-nc": "cc-by-nc",
             "cc-by": "cc-by", "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd", "isc": "isc", "bsl-1.0": "bsl-1",
             "unlicense": "unlicense", "epl": "epl", "eupl": "eupl", "gfdl": "gfdl", "odbl": "odbl", "mpl-2.0": "mpl-2", "lgpl": "lgpl", "agpl": "agpl-3", "gpl-2": "gpl-2", "gpl-3": "gpl-3"}


def _label(identifier: str) -> str:
    name = identifier.lower()
    known = [k for k in _FAMILIES if name == k or name.startswith((k + "-", k + ".", k + "+"))]
    return _FAMILIES[max(known, key=len)] if known else name


def to_postfix(expression: str) -> list[str]:
    """Licence identifiers and operators of an expression in postfix order.

    ``with`` binds tightest, then ``and``, then ``or``.  Reading stops at the first word that can't
    continue the expression, and a bracket left open ends with it.
    """
    output, waiting, operand_next = [], [], True
    for token in _TOKENS.findall(expression):
        word = token.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _RANK:
                break
            else:
                output.append(token)
                operand_next = False
        elif word in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand_next:  # an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return output + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels named in a licence expression, and how freely the text may be used (null if it names none)."""
    stack: list[tuple[set[str], float]] = []
    for token in to_postfix(expression):
        operator = token.lower()
        if operator in _RANK:
            if len(stack) < 2:
                continue
            (right, b), (left, a) = stack.pop(), stack.pop()
            stack.append((left, a) if operator == "with" else
                         (left | right, min(a, b) if operator == "and" else max(a, b)))
        else:
            label = _label(token)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN)))
    return stack[-1] if stack else (set(), None)


def _automaton(base: dict[str, str], notices: dict[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {*base, *notices}:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, base.get(phrase), notices.get(phrase)))
    automaton.add_word(_TAG, (0, None, None))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Words, places of base phrases, their first and last start, base labels, all labels, freedom."""
    words = (text or "").encode("utf-8", "replace").translate(ALPHANUMERIC_BYTES).split()
    line = f" {b' '.join(words).decode()} "
    places, base, found, freedom, tagged = [], set(), set(), [], False
    at = word = 0  # the last notice's start, and its word
    for end, (size, own, other) in automaton.iter(line):
        tagged |= not size
        if own:
            start = end + 1 - size
            word += line.count(" ", at, start) - line.count(" ", start, at)
            at = start
            places.append(word)
            base.add(own)
        found.update(x for x in (own, other) if x)
    freedom = [FREEDOM.get(x, UNKNOWN) for x in found]
    if tagged:
        for expression in _EXPRESSION.findall(text):
            labels, value = evaluate(expression)
            found |= labels
            freedom += [value] if value is not None else []
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(found)), min(freedom, default=UNKNOWN))


RESULT = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())])


def scan_licences(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = (),
                  base: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICE_PHRASES) -> DataFrame:
    """Licence notices of each document.

    Returns the ``keep`` columns with ``n_words``, ``n_base`` (places of base phrases), ``first_word``
    and ``last_word`` (where the first and last of them begin, null without any), ``base_labels`` and
    ``labels`` (sorted, joined by commas) and ``score``: how freely the text may be used, the least of
    its notices, 0.5 without any.  Null and empty texts have no words.  Repeated rows are judged alike.
    Kept columns named like one of these get ``_input`` appended.
    """
    names = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(*keep, text).toDF(*names, "text")

    def scan(batches):
        automaton = _automaton(base, notices)
        for batch in batches:
            found = [scan_text(t.as_py(), automaton) for t in batch["text"]]
            columns = [pa.array([f[i] for f in found], field.type) for i, field in enumerate(RESULT)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*names, *RESULT.names])

    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    result = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double")
    return rows.mapInArrow(scan, ", ".join([*own, result])).toDF(*kept_names(keep, RESULT.names), *RESULT.names)
