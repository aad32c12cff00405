"""Find secrets in texts by known forms and by the entropy of short windows."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Forms with a name, the group whose length counts, and the least length.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile("[0-9a-f]+"), 0, 16),
)
#: Characters of a class and the bits of entropy that a window of them needs.
#: Long words of a text stay under 3.6 bits, random keys of 20 characters are near 4.
CLASSES = (
    (frozenset("0123456789abcdefABCDEF"), 3.0),
    (frozenset("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-="), 3.8),
)
#: Strings that look random but are no secrets: alphabets, placeholders, sample keys and ids of records.
ALLOWED = (
    r"[A-Za-z0-9+/]{30}EXAMPLEKEY",
    r"(?i)abcdefgh|ijklmnop|qrstuvwx|zyxwvuts|01234567|12345678|qwertyui",
    r"(?i)example|placeholder|your[_-]?(api|key|token|secret)|x{6,}",
    r"(?i)^[^0-9a-z]*[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}[^0-9a-z]*$",
)
WINDOW = 20
_CANDIDATE = re.compile(f"[0-9A-Za-z+/_=-]{{{WINDOW},}}")
#: True for every text in which any form or candidate can be found.
_ANY = f"(?i)(password|passwd|secret|token|api_?key)|akia|[0-9a-f]{{16}}|[0-9a-z+/_=-]{{{WINDOW}}}"
_HEX_RUN = re.compile("[0-9a-f]{16,}")
_DIGIT = re.compile("[0-9]")
_JOINTS = str.maketrans("+/_=-", " " * 5)
#: A word, number or short code of a path, address or name, with the signs that join it to others.
_PLAIN = re.compile(r"[+/_=-]?(?<![0-9A-Za-z])(?:[A-Z]?[a-z]{2,}(?:[A-Z][a-z]{2,})*[0-9]{0,4}|[A-Z]{2,}[0-9]{0,4}|[A-Za-z]?[0-9]+|[A-Za-z])"
                    r"(?![0-9A-Za-z])[+/_=-]?")


def entropy_spans(text: str, start: int, end: int, width: int = WINDOW,
                  classes: Sequence[tuple[frozenset, float]] = CLASSES) -> Iterator[tuple[int, int]]:
    """Stretches of ``text[start:end]`` that windows of high entropy cover, joined where they overlap.

    A window counts for the first class that holds all its characters. Moving
    on by one character changes two counts, so the cost of a window does not
    depend on its width.
    """
    terms = [0.0, *(n * math.log2(n) for n in range(1, width + 1))]
    counts: dict[str, int] = {}
    outside, total, found = [0] * len(classes), 0.0, None
    for k in range(start, end):
        for at, step in ((k - width, -1), (k, 1)):
            if at >= start:
                c = text[at]
                n = counts.get(c, 0)
                counts[c] = n + step
                total += terms[n + step] - terms[n]
                for i, (chars, _) in enumerate(classes):
                    outside[i] += step * (c not in chars)
        if k - start + 1 >= width:
            least = next((bits for out, (_, bits) in zip(outside, classes) if not out), math.inf)
            if terms[width] - total >= least * width:
                if found and k - width + 1 <= found[1]:
                    found = found[0], k + 1
                else:
                    if found:
                        yield found
                    found = k - width + 1, k + 1
    if found:
        yield found


def _blank(match: re.Match) -> str:
    return " " * len(match[0])


def _unexplained(text: str, known: Sequence[tuple[int, int]], allowed: Sequence[re.Pattern]) -> Iterator[tuple[int, str]]:
    """Start and characters of the strings that may hold a key, with blanks for what is known or allowed.

    Signs join the parts of a path, an address or a compound, but keys have them, too. Without digits every part
    stands alone. Else words and numbers do so, if they make up a third of the string: a key has them by chance only.
    """
    rest, at = [], 0
    for a, b in known:
        rest += text[at:a], " " * (b - max(a, at))
        at = max(at, b)
    for m in _CANDIDATE.finditer("".join((*rest, text[at:]))):
        part = m[0]
        for pattern in allowed:
            part = pattern.sub(_blank, part)
        if not _DIGIT.search(part):
            part = part.translate(_JOINTS)
        if 3 * sum(len(m[0]) for m in _PLAIN.finditer(part)) >= len(part):
            part = _PLAIN.sub(lambda m: m[0].translate(_JOINTS), part)
        yield m.start(), part


def secret_spans(text: str, allowed: Sequence[re.Pattern]) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start and then kind.

    Kinds are those of ``FORMS`` and ``entropy``, which adds strings of high
    entropy that no form covers and no allowed pattern matches. What is joined
    to such a form or match is judged as if it stood alone.
    """
    found = []
    for kind, pattern, group, least in FORMS:
        pattern = _HEX_RUN if kind == "hex" else pattern  # the same matches, without the short ones
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    for start, part in _unexplained(text, sorted((a, b) for a, b, _ in found), allowed):
        for m in _CANDIDATE.finditer(part):
            found += [(start + a, start + b, "entropy") for a, b in entropy_spans(part, *m.span())]
    order = [*(f[0] for f in FORMS), "entropy"]
    return sorted(found, key=lambda s: (s[0], order.index(s[2])))


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The documents with ``secrets``: an array of ``start``, ``end`` and ``kind``, in code points.

    ``docs`` becomes the struct ``doc``. Whole texts are searched where they are
    read; a null text has none. ``allowed`` lists patterns of strings that only
    look like secrets; known forms, and keys joined to such a string, are
    reported all the same.
    """
    chosen = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    schema = T.StructType([chosen.schema["doc"], T.StructField("secrets", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])))])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(p) for p in allowed]
        for batch in batches:
            texts = batch.column("text")
            likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False)
            rows = [[dict(zip(("start", "end", "kind"), s)) for s in secret_spans(texts[k].as_py(), patterns)] if hit else []
                    for k, hit in enumerate(likely.to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(rows, pa.list_(span))], names=schema.names)

    return chosen.mapInArrow(search, schema)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in the text replaced by ``mark``; secrets that overlap give one mark."""
    found = find_secrets(docs, text)
    own = F.col(f"doc.`{text}`")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("end"))

    def step(done, s):
        fresh = s["start"] >= done["end"]
        until = F.concat(done["text"], F.substring(own, (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")),
                         F.lit(mark))
        return F.struct(F.when(fresh, until).otherwise(done["text"]).alias("text"),
                        F.greatest(done["end"], s["end"]).alias("end"))

    cleaned = F.aggregate("secrets", start, step, lambda d: F.concat(
        d["text"], F.substring(own, (d["end"] + 1).cast("int"), F.lit(2**31 - 1))))
    value = F.when(F.size("secrets") > 0, cleaned).otherwise(own)
    return found.select(*(value.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns))
