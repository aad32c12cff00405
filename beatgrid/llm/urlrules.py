"""Judge URLs by rules for hosts and paths, looked up in a sorted array of digests.

A list of rules is a folder with four files for each part and a table of the
parts, which are in order of the digests:

* ``<part>.digests``: unsigned 64-bit xxHash values of all names, ascending;
* ``<part>.offsets``: 64-bit integers, where each name starts in ``text``, and the end;
* ``<part>.text``: the names themselves, in UTF-8;
* ``<part>.verdicts``: one byte for each name, its place in ``VERDICTS``.

Names are rules, such as ``example.org/en/``, and the host of every rule with a
line break behind it, so that paths are only looked up for listed hosts. Tasks
map the files into memory, find the digests of a batch by binary search and
compare the names, since two of them can share a digest.
"""

from __future__ import annotations

import itertools
import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatgrid.llm.pieces import digests, utf8
from beatgrid.llm.tokenfiles import open_part, open_store
from beatgrid.session import full_path

#: What a name in the files can mean; of rules that are equal the first of these counts.
VERDICTS = ("block", "allow", "host")
_HOST = "\n"
_KINDS = {"digests": "<u8", "offsets": "<i8", "text": "u1", "verdicts": "u1"}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both are empty for null or text without ``://``."""
    place = F.locate("://", url)
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def write_rules(rules: DataFrame, folder: str) -> None:
    """Write rules with the columns ``rule`` (host and path prefix) and ``verdict`` (``block`` or ``allow``).

    A rule without a slash has an empty path and fits every URL of its host.
    Hosts are in lower case. Null rules and other verdicts are left out. ``folder`` must be new and
    within reach of all executors.
    """
    spark, folder = rules.sparkSession, full_path(rules.sparkSession, folder)
    host, place = F.substring_index("rule", "/", 1), F.array_position(F.lit(list(VERDICTS[:2])), F.col("verdict")) - 1
    known = rules.where(F.col("rule").isNotNull() & F.col("verdict").isin(*VERDICTS[:2])).select(
        "rule", place.cast("int").alias("verdict"), F.length("rule") - F.length(host), F.size(F.split(host, r"\.")), host)
    known = known.toDF("name", "verdict", "path", "labels", "host")
    hosts = known.groupBy(F.concat("host", F.lit(_HOST)).alias("name")).agg(
        F.lit(2).alias("verdict"), F.lit(-1).alias("path"), F.max("labels").alias("labels"))
    names = known.groupBy("name").agg(F.min("verdict").alias("verdict"), F.first("path").alias("path"),
                                      F.first("labels").alias("labels")).unionByName(hosts)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Spark has signed integers only; this keeps the order of the unsigned ones
            shifted = (digests(batch.column("name")) ^ np.uint64(1 << 63)).view(np.int64)
            yield batch.append_column("digest", pa.array(shifted))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = (b for b in batches if len(b))
        start = next(filled, None)
        if start is None:
            return
        store, root = open_store(folder)
        part, end, paths, labels = uuid.uuid4().hex, 0, set(), 0
        files = {kind: store.open_output_stream(f"{root}/{part}.{kind}") for kind in _KINDS}
        files["offsets"].write(np.zeros(1, "<i8"))
        for batch in itertools.chain((start,), filled):
            data, ends = utf8(batch.column("name"))
            files["text"].write(np.ascontiguousarray(data))
            files["offsets"].write((end + ends[1:]).astype("<i8"))
            files["digests"].write(batch.column("digest").to_numpy().view(np.uint64) ^ np.uint64(1 << 63))
            files["verdicts"].write(batch.column("verdict").to_numpy().astype(np.uint8))
            end += int(ends[-1])
            paths.update(batch.column("path").to_pylist())
            labels = max(labels, pc.max(batch.column("labels")).as_py())
        for file in files.values():
            file.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "first": start.column("digest")[0].as_py(),
                                           "paths": sorted(paths - {-1}), "labels": labels}],
                                         schema=pa.schema([("part", pa.string()), ("first", pa.int64()),
                                                           ("paths", pa.list_(pa.int32())), ("labels", pa.int32())]))

    store, root = open_store(folder)
    store.create_dir(root)
    shifted = names.mapInArrow(digest, T.StructType([*names.schema, T.StructField("digest", T.LongType())]))
    shifted.repartitionByRange("digest").sortWithinPartitions("digest").mapInArrow(
        write, "part string, first long, paths array<int>, labels int").write.parquet(f"{folder}/parts")


class RuleFiles:
    """The files of a list of rules, mapped into memory where the storage allows it."""

    def __init__(self, folder: str, parts: list[str]):
        store, root = open_store(folder)
        self._parts = [{k: open_part(store, f"{root}/{p}.{k}", kind) for k, kind in _KINDS.items()} for p in parts]
        self._firsts = np.array([p["digests"][0] for p in self._parts], np.uint64)

    def find(self, names: pa.Array, hosts: bool = False) -> np.ndarray:
        """The place in ``VERDICTS`` of each name, or -1; with ``hosts`` only listed hosts are found, else only rules."""
        keys, found = digests(names), np.full(len(names), -1)
        data, ends = utf8(names)
        home = np.searchsorted(self._firsts, keys, "right") - 1
        for k in np.unique(home[home >= 0]):
            part, own = self._parts[k], np.flatnonzero(home == k)
            place = np.searchsorted(part["digests"], keys[own])
            while len(own):  # names that share a digest are neighbours
                inside = place < len(part["digests"])
                own, place = own[inside], place[inside]
                same = part["digests"][place] == keys[own]
                own, place = own[same], place[same]
                equal = np.fromiter((np.array_equal(data[ends[i]:ends[i + 1]], part["text"][part["offsets"][p]:part["offsets"][p + 1]])
                                     and hosts == (part["verdicts"][p] == 2) for i, p in zip(own, place)), bool, len(own))
                found[own[equal]] = part["verdicts"][place[equal]]
                own, place = own[~equal], place[~equal] + 1
        return found


def _endings(hosts: pa.Array, labels: int) -> tuple[np.ndarray, list[str]]:
    """Every host with its parent domains of at most ``labels`` labels, longest first, and whose they are."""
    owners, names = [], []
    for k, host in enumerate(hosts.to_pylist()):
        last = host.rsplit(".", labels)
        for i in range(len(last) > labels, len(last)):
            owners.append(k)
            names.append(".".join(last[i:]))
    return np.array(owners, np.int64), names


def judge_urls(pages: DataFrame, folder: str, url: str = "url", default: str = "allow") -> DataFrame:
    """The rows, as the struct ``doc``, with ``host``, ``path``, ``rule`` and ``verdict`` of their URL.

    ``folder`` is one that ``write_rules`` has written. A rule fits its host and
    all subdomains if the path starts with the rule's; the longest that fits
    counts, and of equally long ones that of the longer host. Without one,
    ``rule`` is null and the verdict ``default``. A null URL has an empty host.
    """
    spark, folder = pages.sparkSession, full_path(pages.sparkSession, folder)
    # one row for each file
    parts = sorted(spark.read.parquet(f"{folder}/parts").collect(), key=lambda r: r["first"])
    names, labels = [r["part"] for r in parts], max((r["labels"] for r in parts), default=0)
    sizes = sorted({n for r in parts for n in r["paths"]}, reverse=True)
    host, path = url_parts(F.col(f"doc.`{url}`"))
    chosen = pages.select(F.struct("*").alias("doc")).select("doc", host.alias("host"), path.alias("path"))
    schema = T.StructType([*chosen.schema, T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = RuleFiles(folder, names)
        for batch in batches:
            hosts = pc.dictionary_encode(batch.column("host"))
            owners, endings = _endings(hosts.dictionary, labels) if names else (np.zeros(0, np.int64), [])
            listed: dict[int, list[str]] = {}
            known = rules.find(pa.array([e + _HOST for e in endings], pa.string()), hosts=True) >= 0
            for k in np.flatnonzero(known):
                listed.setdefault(int(owners[k]), []).append(endings[k])
            asked, rows = [], []
            for row, code in enumerate(hosts.indices.to_pylist()):
                if code in listed:
                    own = batch.column("path")[row].as_py()
                    # candidates of a row stand from the longest to the shortest
                    tried = [e + own[:n] for e in listed[code] for n in sizes if n <= len(own)]
                    asked += sorted(tried, key=len, reverse=True)
                    rows += [row] * len(tried)
            found = rules.find(pa.array(asked, pa.string()))
            hit = np.flatnonzero(found >= 0)
            row, first = np.unique(np.array(rows, np.int64)[hit], return_index=True)
            rule, verdict = np.full(len(batch), None, object), np.full(len(batch), default, object)
            rule[row] = [asked[k] for k in hit[first]]
            verdict[row] = [VERDICTS[v] for v in found[hit[first]]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             names=schema.names)

    return chosen.mapInArrow(judge, schema)
