"""Find and redact personal data.

Addresses, IP numbers, card and phone numbers in their plain forms are always found. For the
rest, generous patterns propose candidates, which may overlap: numbers as long or grouped like
a phone number, addresses spelled out, long mixed tokens. Boosted trees score each candidate by its
format and the words before it, and a threshold per kind, calibrated on examples held out
from training, decides. The trees are trained by Spark MLlib on generated examples, whose
number is bounded and whose labels are known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from vaxgrid.llm.text import bound_arrow_batches
from vaxgrid.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

MAIL_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is only tried from its first digit, as no match can start later in it.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates beyond the plain forms.
LOOSE = {
    "phone": re.compile(r"(?<![\w.+-])\(?(?:[0-9](?:\)?[ ./-]{0,2}\(?[0-9]){6,14}|[0-9]{2,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,5})(?![\w-])"),
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[\w-]{1,64}){1,5}"),
    "secret": re.compile(r"(?<![\w+/-])(?=[\w+/-]*?[0-9])[\w+/-]{16,}+(?:\.[\w+/-]{16,}+)*+"),
}
HINTS = {
    "phone": re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|cell|contact|dial)\b"),
    "email": re.compile(r"(?i)\b(?:mail|write|contact|reach)\b"),
    "secret": re.compile(r"(?i)(?:token|secret|passw|api.?key|\bkey\b|auth|credential)"),
}
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ASSIGNED = re.compile(r"[=:]\s*[\"']?\Z")

# Examples generated for training and calibration, and the precision that a threshold has to reach.
EXAMPLES = 4000
PRECISION = 0.98


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. The part before each @ is read backwards, so long words cost nothing."""
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in MAIL_NAME_CHARS:
            start -= 1
        host = MAIL_HOST.match(text, at + 1)
        if host and start < at:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of personal data in its plain forms; numbers that fail their check are left out."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.group().split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group()) if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of everything that the generous patterns propose; spans may overlap."""
    for kind, pattern in LOOSE.items():
        if kind != "email" or "(at" in text or "[at" in text or "(AT" in text or "[AT" in text:
            for m in pattern.finditer(text):
                yield m.start(), KINDS.index(kind), m.end()


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of a candidate and what stands just before it."""
    value, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall(r"[0-9]+", value)
    digits, letters = sum(map(len, groups)), sum(c.isalpha() for c in value)
    hint = {name: float(bool(pattern.search(before))) for name, pattern in HINTS.items()}
    return [float(kind), float(len(value)), float(digits), digits / len(value), letters / len(value),
            len(set(value)) / len(value), float(len(groups)), float(max(map(len, groups), default=0)),
            float(min(map(len, groups), default=0)), float("(" in value), float(bool(re.match(r"(?:19|20)\d\d\b", value))),
            hint.get(KINDS[kind], 0.0), float(bool(ASSIGNED.search(before))), float(value.count("."))]


def generated_examples(n: int = EXAMPLES, seed: int = 7) -> list[tuple[list[float], int]]:
    """Features and labels of made-up candidates in made-up sentences."""
    rng = random.Random(seed)
    number = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    mixed = lambda chars, k: "".join(rng.choice(chars) for _ in range(k))
    word = lambda: mixed("abcdefghilmnoprstu", rng.randint(2, 9))
    wordy = lambda: "-".join(word() for _ in range(4)) + "-" + number(rng.randint(1, 4))
    forms: list[tuple[str, int, tuple[str, ...], Callable[[], str]]] = [
        ("phone", 1, ("call ", "phone: ", "tel. ", "mobile ", ""), lambda: f"({number(3)}) {number(3)}-{number(4)}"),
        ("phone", 1, ("call ", "fax ", "dial ", "contact "), lambda: f"{number(3)}-{number(3)}-{number(4)}"),
        ("phone", 1, ("tel ", "phone ", "mobile "), lambda: f"0{number(3)} {number(3)} {number(3)}"),
        ("phone", 1, ("call ", "tel ", "phone: ", "mobile ", "contact "), lambda: rng.choice(("0", "")) + number(rng.randint(7, 11))),
        ("phone", 1, ("tel ", "call ", "fax ", "cell "), lambda: f"{number(rng.randint(3, 5))} {number(rng.randint(6, 7))}"),
        ("phone", 1, ("call ", "phone ", "dial ", ""), lambda: f"({number(3)}){number(3)}-{number(4)}"),
        ("phone", 0, ("order ", "id ", "invoice: ", "about ", ""), lambda: rng.choice(("0", "")) + number(rng.randint(7, 14))),
        ("phone", 0, ("values ", "order ", "table ", ""), lambda: f"{number(rng.randint(3, 5))} {number(rng.randint(6, 7))}"),
        ("phone", 0, ("on ", "since ", ""), lambda: f"{rng.choice(('19', '20'))}{number(2)}-{number(2)}-{number(2)}"),
        ("phone", 0, ("", "from "), lambda: f"{number(2)}.{number(2)}.{number(4)}"),
        ("phone", 0, ("pages ", "about ", "scores "), lambda: f"{number(rng.randint(2, 4))}-{number(rng.randint(2, 4))}"),
        ("phone", 0, ("values ", "", "table "), lambda: " ".join(number(rng.randint(2, 5)) for _ in range(rng.randint(2, 6)))),
        ("email", 1, ("mail ", "write to ", ""), lambda: f"{word()} (at) {word()} (dot) {word()}"),
        ("email", 1, ("mail ", ""), lambda: f"{word()}[at]{word()}.{word()}"),
        ("secret", 1, ('token = "', "api_key: ", "secret=", "password: ", 'key = "'), lambda: mixed("0123456789abcdef", rng.choice((32, 40, 64)))),
        ("secret", 1, ('token = "', "apikey=", "secret: "), lambda: mixed("ABCDEFGHKMabcdefghkm0123456789", rng.randint(18, 44)) + number(1)),
        ("secret", 1, ('token = "', "api_key: ", "secret=", 'key = "'), lambda: mixed(BASE64, int(2 ** rng.uniform(5, 13)))),
        ("secret", 1, ('token = "', "auth: ", "token: "), lambda: ".".join(mixed(BASE64, rng.randint(20, 400)) for _ in range(3))),
        ("secret", 0, ("data ", "see ", "image ", ""), lambda: mixed(BASE64, int(2 ** rng.uniform(5, 13)))),
        ("secret", 0, ("commit ", "file ", "see ", ""), lambda: mixed("0123456789abcdef", 40) + number(1)),
        ("secret", 0, ("see ", "", "at ", "key "), wordy),
        ("secret", 0, ("number ", "", "order ", "id: "), lambda: number(rng.randint(16, 24))),
    ]
    found = []
    for i in range(n):
        kind, label, hints, value = forms[i % len(forms)]
        before, text = f"{word()} {word()} {rng.choice(hints)}", value()
        found.append((features(before + text + " " + word(), len(before), KINDS.index(kind), len(before) + len(text)), label))
    return found


@dataclass(frozen=True)
class Model:
    """Boosted trees as nested tuples (feature, threshold, left, right) with numbers as leaves, and a threshold per kind."""

    trees: tuple
    weights: tuple[float, ...]
    thresholds: dict[int, float]

    def score(self, row: list[float]) -> float:
        total = 0.0
        for weight, node in zip(self.weights, self.trees):
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node
        return total


def _tree(node) -> tuple | float:
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def calibrate(scores: list[tuple[float, int]], precision: float = PRECISION) -> float:
    """Lowest threshold above which held-out examples are right often enough; infinite if there is none."""
    right, best = 0, float("inf")
    ranked = sorted(scores, reverse=True)
    for i, (score, label) in enumerate(ranked):
        right += label
        last_of_ties = i + 1 == len(ranked) or ranked[i + 1][0] < score
        if last_of_ties and right >= precision * (i + 1):
            best = score
    return best


_MODELS: dict[int, Model] = {}


def train(spark: SparkSession, examples: int = EXAMPLES) -> Model:
    """Train on three quarters of the generated examples and calibrate on the rest; once per process."""
    if examples not in _MODELS:
        rows = generated_examples(examples)
        # The forms take turns, so every stretch of this length holds all of them.
        held = [row for i, row in enumerate(rows) if i // 50 % 4 == 0]
        used = [(Vectors.dense(x), float(y)) for i, (x, y) in enumerate(rows) if i // 50 % 4]
        frame = spark.createDataFrame(used, ["features", "label"]).coalesce(1)
        fitted = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=1).fit(frame)
        trees = tuple(_tree(tree._call_java("rootNode")) for tree in fitted.trees)
        model = Model(trees, tuple(fitted.treeWeights), {})
        for kind in range(len(KINDS)):
            model.thresholds[kind] = calibrate([(model.score(x), y) for x, y in held if x[0] == kind])
        _MODELS[examples] = model
    return _MODELS[examples]


def find_spans(text: str | None, model: Model) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, added) in order. Added spans reach beyond plain ones and overlap no better-scored ones."""
    text = text or ""
    chosen = [(start, kind, end, False) for start, kind, end in plain_spans(text)]
    plain, taken = bytearray(len(text)), bytearray(len(text))
    for start, _, end, _ in chosen:
        plain[start:end] = b"\1" * (end - start)
    wider = [c for c in candidates(text) if plain.find(0, c[0], c[2]) >= 0]
    scored = ((model.score(features(text, *c)), c) for c in wider)
    for _, (start, kind, end) in sorted(((s, c) for s, c in scored if s >= model.thresholds[c[1]]), reverse=True):
        if taken.find(1, start, end) < 0:
            chosen.append((start, kind, end, True))
            taken[start:end] = b"\1" * (end - start)
    return sorted(chosen)


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("added", BooleanType())]))


def span_finder(spark: SparkSession) -> Callable[[str], Column]:
    """A column function from texts to spans of personal data, in code points. NULL and empty texts have none."""
    model = train(spark)

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("added", pa.bool_())]))
        for batch in batches:
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e, "added": a} for s, k, e, a in find_spans(text.as_py(), model)]
                            for text in batch], kind)

    return find


def redact(text: str | None, model: Model) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans the union is replaced."""
    if text is None:
        return None
    parts, at = [], 0
    for start, kind, end, _ in find_spans(text, model):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` counted anew; a NULL text stays NULL."""
    bound_arrow_batches(docs.sparkSession)
    model = train(docs.sparkSession)

    @F.arrow_udf(StringType())
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([redact(text.as_py(), model) for text in batch], pa.string())

    columns = docs.columns
    cleaned = docs.withColumn("text", clean("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else cleaned


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain forms, and all spans."""
    bound_arrow_batches(spark)
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).select("doc_id", span_finder(spark)("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["added"])
    counts = {f"n_{kind}": F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long") for kind in KINDS[:4]}
    return (docs.withColumn("plain", plain).withColumns(counts)
            .select("doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans")))
