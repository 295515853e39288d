"""Personal data in texts: exact patterns, completed by a skip-chain random field.

Patterns find e-mail addresses, IPv4 addresses, payment cards and international
phone numbers.  They miss mentions in an odd form: a card number glued to
another, a phone number without its plus sign.  Every number or address token
that no pattern took becomes a node of a random field together with the
pattern matches.  A node's own potential says how often tokens of its shape are
personal data in the whole corpus; neighbours are joined in a chain, and all
mentions of one value, however far apart and in whatever form, are joined to a
node of that value, which makes them take one label.  If a pattern matched any
of them, its kind holds for all.  Loopy message passing then labels all nodes of
a document.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.worker import slices
from churnlens.sources.storage import materialize, run_folder

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match always takes its last run of digits whole, so none starts inside a run.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"\+?[0-9](?:[0-9().-]*[0-9])?")
# What may follow the @ of an address in an odd form.
HOST = re.compile(r"[^\s@]*[^\s@.,;:!?]")
EVIDENCE = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[0-9]+")
# What may stand between the digits of one phone number.
GAP = re.compile(r"[\x20().-]{1,3}")

# Up to this many shapes are sent to every task; more are joined to the texts that hold them.
SENT_SHAPES = 10_000
# Longer shapes are told apart by a hash.
SHAPE_CHARS = 40
# Unmatched tokens added to each shape's count, so that a few matches are no evidence.
UNMATCHED = 5.0
# Fewer digits than this make a token too short to be personal data by itself.
LEAST_DIGITS = 7
# Pull between a value and its mentions, which outweighs what any shape says, and between neighbours.
SAME, CHAIN = 40.0, 0.1
# Odds against a card whose digits fail the checksum or are too few or many; only an equal sure one outweighs them.
NO_CARD = -12.0
# Potential of the labels that a pattern match rules out.
NEVER = -100.0
PASSES = 10
# Characters of text handled at once.
CHUNK_CHARS = 4_000_000


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            free = match.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and then start; offsets count code points."""
    if not text or not EVIDENCE.search(text):
        return []
    spans = [(0, *span) for span in _emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return spans


def _shape(token: str) -> str:
    """Letters as a, digits as their number, other characters as they are."""
    token = re.sub(r"[^\W\d_]+", "a", token)
    token = re.sub(r"[0-9]+", lambda m: str(min(20, len(m[0]))), token)
    return token if len(token) <= SHAPE_CHARS else hashlib.blake2b(token.encode("utf-8", "replace"), digest_size=16).hexdigest()


def _phone_forms(text: str, spans):
    """Where the digits of a matched phone number stand again, grouped in any way, with or without its first ones."""
    tails = set()
    for kind, start, end in spans:
        if KINDS[kind] == "phone":
            digits = "".join(DIGITS.findall(text[start:end]))
            tails.update(digits[i:].lstrip("0") for i in range(len(digits) - LEAST_DIGITS + 1))
    groups = [m.span() for m in DIGITS.finditer(text)] if tails else []
    for i, (_, end) in enumerate(groups):
        digits, first, found = "", end, None
        for start, stop in groups[i::-1]:
            # The longest number has 15 digits, and two zeros may stand for its plus sign.
            if len(digits) + stop - start > 17 or digits and not GAP.fullmatch(text, stop, first):
                break
            digits, first = text[start:stop] + digits, start
            if len(digits) >= LEAST_DIGITS and digits.lstrip("0") in tails:
                found = start - (text[start - 1:start] == "(" and ")" in text[start:end]), end
        if found:
            yield found


def _addresses(text: str):
    """Unbroken runs of characters around each @, found from the @ so that long runs are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, host = at, HOST.match(text, at + 1)
        while start > free and not text[start - 1].isspace():
            start -= 1
        free = at + 1
        if host and start < at:
            yield start, host.end(), None
        at = text.find("@", free)


def _own(token: str, potentials: dict, unknown) -> np.ndarray:
    """What a token says about its own labels: its shape, and for cards the checksum."""
    own, digits = np.array(potentials.get(_shape(token), unknown), float), "".join(DIGITS.findall(token))
    if len(own) > 1 and not (16 <= len(digits) <= 19 and _luhn(digits)):
        own[KINDS.index("card") + 1] += NO_CARD
    return own


def _untouched(candidates, nodes):
    """The candidates, in text order, that touch no node."""
    taken = 0
    for a, b in candidates:
        while taken < len(nodes) and nodes[taken][1] <= a:
            taken += 1
        # Matches of different kinds may overlap; the few next ones are looked at.
        if not any(start < b and end > a for start, end, _ in nodes[taken:taken + 4]):
            yield a, b, None


def _nodes(text: str, spans) -> list[tuple[int, int, int | None]]:
    """(start, end, kind or None) of matches and of the tokens that no match touches, in text order."""
    nodes = sorted((start, end, kind) for kind, start, end in spans)
    nodes = sorted([*nodes, *_untouched(_phone_forms(text, spans), nodes)], key=lambda n: n[:2])
    addresses = list(_untouched((a[:2] for a in _addresses(text)), nodes))
    nodes = sorted([*nodes, *addresses], key=lambda n: n[:2])
    numbers = (m.span() for m in NUMBER.finditer(text) if sum("0" <= c <= "9" for c in m[0]) >= LEAST_DIGITS)
    return sorted([*nodes, *_untouched(numbers, nodes)], key=lambda n: n[:2])


def _shape_counts(batches):
    """Per batch: how often each shape was matched as each kind, or not at all."""
    for batch in batches:
        counts = Counter()
        for text in batch.column(0).to_pylist():
            if text and EVIDENCE.search(text):
                counts.update((_shape(text[a:b]), -1 if kind is None else kind)
                              for a, b, kind in _nodes(text, pattern_spans(text)))
        yield pa.record_batch([pa.array([s for s, _ in counts], pa.string()), pa.array([k for _, k in counts], pa.int32()),
                               pa.array(list(counts.values()), pa.int64())], ["shape", "kind", "n"])


def _open_shapes(batches):
    """Per text: its key and the distinct shapes of its tokens that no pattern matched."""
    for batch in batches:
        keys, shapes = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text and EVIDENCE.search(text):
                found = {_shape(text[a:b]) for a, b, kind in _nodes(text, pattern_spans(text)) if kind is None}
                keys += [key] * len(found)
                shapes += found
        yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(shapes, pa.string())], ["key", "shape"])


def shape_potentials(documents: DataFrame) -> DataFrame:
    """(shape, potentials): log shares of none and of each kind, counted over all documents.

    Holds the shapes that were matched at some places and not at others.  A shape
    never matched says no more than an unknown one, and one always matched is
    never asked for.
    """
    counts = documents.select("text").mapInArrow(_shape_counts, "shape string, kind int, n long")
    kinds = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"k{k + 1}") for k in range(-1, len(KINDS))]
    mixed = counts.groupBy("shape").agg(*kinds).filter("k0 > 0 and k1 + k2 + k3 + k4 > 0")
    smooth = [F.col("k0") + UNMATCHED, *[F.col(f"k{k + 1}") + 0.01 for k in range(len(KINDS))]]
    return mixed.select("shape", F.array(*[F.log(c / sum(smooth)) for c in smooth]).alias("potentials"))


def _with_potentials(documents: DataFrame) -> tuple[DataFrame, dict | None]:
    """The documents and the potentials of all shapes; if these are many, each text's own as a further last column."""
    known = materialize(shape_potentials(documents), f"{run_folder(documents.sparkSession, 'personal_data')}/shapes")
    few = known.limit(SENT_SHAPES + 1).collect()
    if len(few) <= SENT_SHAPES:
        return documents, {r["shape"]: r["potentials"] for r in few}
    # Equal texts have one key and one row of shapes, whatever their ids.
    key, column = F.xxhash64("text"), max(documents.columns, key=len) + "_shapes"
    held = documents.select(key.alias("key"), "text").mapInArrow(_open_shapes, "key long, shape string").distinct()
    own = held.join(known, "shape").groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("shape", "potentials"))).alias(column))
    return documents.join(own.withColumnRenamed("key", column + "_key"), key == F.col(column + "_key"), "left").select(
        *[documents[c] for c in documents.columns], column), None


def _each_potentials(batch: pa.RecordBatch, sent: dict | None):
    """The potentials that hold for each text of a batch."""
    return repeat(sent, len(batch)) if sent is not None else (dict(own or ()) for own in batch.columns[-1].to_pylist())


def _label(text: str, nodes, potentials) -> list[int]:
    """Most probable label of each node: 0 for none, else kind + 1."""
    unknown = np.log([0.98] + [0.02 / len(KINDS)] * len(KINDS))
    own = np.array([_own(text[a:b], potentials, unknown) for a, b, _ in nodes])
    edges, mentions = [(i, i + 1, CHAIN) for i in range(len(nodes) - 1)], {}
    for i, (a, b, kind) in enumerate(nodes):
        if kind is not None:
            own[i] = NEVER
            own[i, kind + 1] = 0.0
        # Mentions of one value share the part before the @, or their last digits.
        word = text[a:b].lower()
        value = word[:word.index("@") + 1] if "@" in word else "".join(DIGITS.findall(word))[-LEAST_DIGITS:]
        mentions.setdefault(value, []).append(i)
    repeated = [found for found in mentions.values() if len(found) > 1]
    values = np.zeros((len(repeated), own.shape[1]))
    for value, found in enumerate(repeated):
        edges += [(len(nodes) + value, i, SAME) for i in found]
        if sure := {nodes[i][2] + 1 for i in found if nodes[i][2] is not None}:
            values[value] = NEVER
            values[value, list(sure)] = 0.0
    own = np.concatenate([own, values])
    left, right, weight = map(np.array, zip(*edges))
    source, target = np.append(left, right), np.append(right, left)
    back = np.roll(np.arange(len(source)), len(left))
    agree = np.exp(np.append(weight, weight))[:, None]
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(PASSES):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        p = np.exp(sent - sent.max(1, keepdims=True))
        new = np.log(p.sum(1, keepdims=True) + (agree - 1) * p)
        messages = new - new.max(1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief[:len(nodes)].argmax(1).tolist()


def personal_spans(text: str | None, potentials: dict) -> tuple[list, list]:
    """Pattern matches, and these together with the spans that the random field adds."""
    base = pattern_spans(text)
    if not text or not EVIDENCE.search(text):
        return base, base
    nodes = _nodes(text, base)
    if len(nodes) == len(base):
        return base, base
    if len(nodes) == 1:
        labels = [int(_own(text[nodes[0][0]:nodes[0][1]], potentials, [0.0]).argmax())]
    else:
        labels = _label(text, nodes, potentials)
    added = [(label - 1, a, b) for (a, b, kind), label in zip(nodes, labels) if kind is None and label]
    return base, sorted(base + added)


def _written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Locate personal data in every whole text.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, the
    numbers of pattern matches; ``base_sha256`` of their list
    ``kind:start:end,...``; and ``spans``, the list including what the random
    field adds.  A null text counts as empty and has no spans; other columns
    are ignored; repeated rows stay repeated.
    """
    texts, sent = _with_potentials(documents.select("doc_id", "text"))

    def run(batches):
        for batch in batches:
            for a, b in slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), CHUNK_CHARS):
                counts, hashes, written = [[] for _ in KINDS], [], []
                for text, potentials in zip(batch.column(1)[a:b].to_pylist(), _each_potentials(batch[a:b], sent)):
                    base, spans = personal_spans(text, potentials)
                    for kind, column in enumerate(counts):
                        column.append(sum(s[0] == kind for s in base))
                    hashes.append(hashlib.sha256(_written(base).encode()).hexdigest())
                    written.append(_written(spans))
                yield pa.record_batch([batch.column(0)[a:b], *[pa.array(c, pa.int64()) for c in counts],
                                       pa.array(hashes), pa.array(written)], names)

    names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"]
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return texts.mapInArrow(run, schema)


def masked(text: str, spans) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text``; null texts and all other columns stay as they are."""
    texts, sent = _with_potentials(documents)
    place, width = documents.columns.index("text"), len(documents.columns)

    def run(batches):
        for batch in batches:
            clean = [t and masked(t, personal_spans(t, potentials)[1])
                     for t, potentials in zip(batch.column(place).to_pylist(), _each_potentials(batch, sent))]
            columns = [pa.array(clean, batch.schema.field(place).type) if i == place else c
                       for i, c in enumerate(batch.columns[:width])]
            yield pa.record_batch(columns, batch.schema.names[:width])

    return texts.mapInArrow(run, documents.schema)
