"""Find licences in texts by the rare words of their notices.

The index holds, for each licence notice, its words that the fewest notices share,
with their positions. A text that has such words is lined up with the notice: words
that belong together agree on where the notice would begin. A place where enough of
them agree is a licence if the notice's key phrases stand there as well. Where the
phrase of one notice begins another's, as in "CC BY-NC" and "CC BY-NC-SA", the longer counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.llm.tables import add_text_columns, corpus_table
from carelake.llm.words import LETTERS, Words, windows


@dataclass(frozen=True)
class Notice:
    """The wording of a licence notice, and the phrases that must stand in it."""

    label: str
    text: str
    phrases: tuple[str, ...]


#: Clauses that a Creative Commons licence may add to attribution, short and written out.
CLAUSES = {
    "nc": "noncommercial",
    "sa": "sharealike",
    "nd": "noderivatives",
    "nc sa": "noncommercial sharealike",
    "nc nd": "noncommercial noderivatives",
}
#: How SPDX identifiers begin, and the licence they stand for.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "bsd": "bsd", "mpl": "mpl", "isc": "isc",
    "unlicense": "unlicense", "bsl": "boost", "epl": "epl", "cc0": "cc0", "cc by": "cc-by",
} | {f"cc by {clauses}": f"cc by {clauses}".replace(" ", "-") for clauses in CLAUSES}
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted", "free of charge")),
    Notice("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", ("apache license",)),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("gpl", "this work is licensed under the gnu general public license version 3", ("gnu general public license",)),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", ("redistribute it", "gnu general public license")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use", "source and binary forms")),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Notice("cc-by", "creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Notice("cc-by", "creative commons attribution 3 0 unported license", ("creative commons attribution 3 0",)),
    Notice("cc-by", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("cc0", "has waived all copyright and related or neighboring rights to", ("waived all copyright and related or neighboring rights",)),
    Notice("cc0", "cc0 1 0 universal", ("cc0 1 0",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", ("permission to use copy modify", "with or without fee is hereby granted", "appear in all copies")),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Notice("boost", "distributed under the boost software license version 1 0", ("boost software license",)),
    Notice("epl", "made available under the terms of the eclipse public license 2 0", ("eclipse public license",)),
    Notice("apache", "apache 2 0 license", ("apache 2 0",)),
    *(Notice(f"cc by {short}".replace(" ", "-"), f"licensed under cc by {short} 4 0", (f"cc by {short}",)) for short in CLAUSES),
    *(Notice(f"cc by {short}".replace(" ", "-"), f"creative commons attribution {long} 4 0 international license", (f"creative commons attribution {long}",)) for short, long in CLAUSES.items()),
    *(Notice(label, f"spdx license identifier {name}", (f"spdx license identifier {name}",)) for name, label in IDENTIFIERS.items()),
)
#: Names of licences; a text that has one has the licence.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
COLUMNS = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def rare_words(notices: tuple[Notice, ...], most: int) -> dict[bytes, list[tuple[int, int]]]:
    """For the ``most`` rarest words of each notice, where they stand: ``(notice, position)``."""
    texts = [notice.text.encode().split() for notice in notices]
    weight = {word: log(len(texts) / sum(word in text for text in texts)) for text in texts for word in text}
    places = defaultdict(list)
    for i, text in enumerate(texts):
        for word in sorted(set(text), key=lambda w: (-weight[w], text.index(w)))[:most]:
            places[word] += [(i, at) for at, other in enumerate(text) if other == word]
    return dict(places)


def _finder(text_column: str, notices: tuple[Notice, ...], names: Mapping[str, str], most_words: int, least_agreeing: float) -> Callable[[], Callable]:
    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        places = rare_words(notices, most_words)
        expected = [len({w for w, at in places.items() if any(i == n for i, _ in at)}) for n in range(len(notices))]
        known = np.sort(Words(pa.array(list(places), pa.binary()).cast(pa.string()), LETTERS).hashes())
        named = {tuple(name.encode().split()): label for name, label in names.items()}
        lengths = {size: np.sort(np.concatenate([_whole(words) for words in named if len(words) == size])) for size in {len(w) for w in named}}

        def place_of(words: Words, begin: int, end: int, phrase: str) -> int | None:
            """The word with which a phrase begins between two words."""
            before, found, _ = (b" " + b" ".join(words.word(i) for i in range(begin, end)) + b" ").partition(f" {phrase} ".encode())
            return begin + before.count(b" ") if found else None

        def notices_in(words: Words, first: int, last: int, at: np.ndarray) -> dict[str, float]:
            """Labels of the notices in a text whose words ``at`` are in the index."""
            agreeing, places_of, found = defaultdict(set), defaultdict(list), {}
            for place in at.tolist():
                for notice, position in places.get(word := words.word(place), ()):
                    agreeing[notice, place - position].add(word)
            for (notice, begin), seen in agreeing.items():
                share = len(seen) / expected[notice]
                if share >= least_agreeing:
                    end = min(last, begin + len(notices[notice].text.split()))
                    at_phrases = [place_of(words, max(first, begin), end, phrase) for phrase in notices[notice].phrases]
                    if None not in at_phrases:
                        first_phrase = "".join(notices[notice].phrases[:1])
                        places_of[(at_phrases or [begin])[0]].append((len(first_phrase), notices[notice].label, share))
            for here in places_of.values():
                # Of notices that begin alike, the one that says most is meant.
                longest = max(length for length, _, _ in here)
                for length, label, share in here:
                    if length == longest:
                        found[label] = max(share, found.get(label, 0))
            return found

        def work(part: pa.RecordBatch) -> list[pa.Array]:
            words = Words(part.column(text_column), LETTERS, lower=True)
            hashes = words.hashes()
            starts = defaultdict(list)
            for size, wanted in lengths.items():
                found, begin = windows(hashes, words.first, size)
                for i in begin[_among(found, wanted)].tolist():
                    if label := named.get(tuple(words.word(i + k) for k in range(size))):
                        starts[int(np.searchsorted(words.first, i, "right")) - 1].append((i, label))
            indexed = np.flatnonzero(_among(hashes, known))
            edges = np.searchsorted(indexed, words.first)
            rows = []
            for i, (first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                base, at = starts.get(i, []), indexed[edges[i] : edges[i + 1]]
                found = notices_in(words, first, last, at) if len(at) > 1 else {}
                labels = {label for _, label in base}
                rows.append((
                    last - first, len(base), min(base)[0] - first if base else None, max(base)[0] - first if base else None,
                    ",".join(sorted(labels)), ",".join(sorted(labels | set(found))), float(max([*found.values(), 0.5 * bool(base)])),
                ))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            return [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]

        return work

    return prepare


def _whole(words: tuple[bytes, ...]) -> np.ndarray:
    texts = Words(pa.array([b" ".join(words)], pa.binary()).cast(pa.string()), LETTERS)
    return windows(texts.hashes(), texts.first, len(words))[0]


def _among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in a short sorted array."""
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def find_licenses(
    docs: DataFrame, text_column: str = "text", notices: tuple[Notice, ...] = NOTICES, names: Mapping[str, str] = NAMES,
    most_words: int = 6, least_agreeing: float = 0.6, keep_text: bool = True,
) -> DataFrame:
    """Add the licences found in each text.

    ``n_base`` counts the places where a licence is named, ``first_word`` and
    ``last_word`` are the first and last of them (null without any), ``base_labels``
    their licences. ``labels`` also has the licences whose notice stands in the text:
    of the notice's ``most_words`` rarest words, the share ``least_agreeing`` must
    stand where it has them. ``score`` is the largest such share, and at least 0.5
    where a licence is named. Words are runs of ASCII letters, digits and non-ASCII
    characters without ASCII case. A null text has no words and no licence. Input
    columns named like a new one are replaced.
    """
    return add_text_columns(docs, text_column, COLUMNS, _finder(text_column, notices, names, most_words, least_agreeing), keep_text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return find_licenses(corpus_table(spark, root, "documents").select("doc_id", "text"), keep_text=False)
