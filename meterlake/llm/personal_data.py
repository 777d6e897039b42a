"""Find and mask personal data with SQL expressions only.

Addresses and numbers with a fixed form are found by pattern and checked: email, ip,
card and phone.  Secrets have no fixed form.  For those, three labelers vote on every
long mixed string, and on whatever is assigned to a name that ends in a secret word: its
shape, the words before it, and whether it stands in an assignment.  Expectation-maximisation estimates from their agreement how reliable each
is, and a logistic classifier learns from the resulting probabilities to decide alone,
from more features than the votes.

Votes and features are yes or no, so the whole corpus sums up to at most 64 counts;
the models are fitted on those.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = 4

# Each run of characters is tried once, from its start or where the last match ended.
_NAME, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@{_LABEL}++(?:\.{_LABEL}++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Words for secrets that end the names of settings, in the languages such texts come in.
SECRET_WORDS = "|".join((
    "token|secret|password|passwd|passphrase|passcode|pwd|pass|key|apikey|auth|bearer|credential|credentials",
    "passwort|kennwort|schlüssel|geheimnis|zugangscode",
    "mot de passe|motdepasse|clé|jeton",
    "contraseña|contrasena|clave|secreto",
    "senha|chave|segredo|chiave|segreto|wachtwoord|sleutel|hasło|şifre|parola|пароль|ключ",
    "密码|密碼|密钥|口令|パスワード|비밀번호",
))
# A value without quotes ends at a blank or a script that is written without blanks; closing marks stay outside.
_ASSIGN = r"[\"'`\])]{0,3}[\x20\t]{0,9}(?::=|=>|==|[=:：])[\x20\t]{0,9}"
# A name's last word starts after anything but a letter, at a change of case, or anywhere in scripts without blanks.
_WORD_START = r"(?:(?<!\p{L})|(?<=\p{Ll})(?=\p{Lu})|(?=[\p{IsHan}\p{IsKatakana}\p{IsHangul}]))"
# Names are looked up backwards from the few assignments, so the list of words costs little.
_NAMED = rf"(?={_ASSIGN})(?<={_WORD_START}(?iu:{SECRET_WORDS})){_ASSIGN}"
_BARE = r"[!-~\u00C0-\u024F]*[!-~\u00C0-\u024F&&[^.,;:)\]}>\"'`]]"
ASSIGNED = rf"""{_NAMED}(?:"[^"\r\n]++(?=")|'[^'\r\n]++(?=')|(?!""|'')["']?{_BARE})"""
# Letters and digits joined by marks that keys and encodings use, unless a secret word in them names what follows.
_RUN = "[A-Za-z0-9+/_.-]"
LONG = rf"(?<![A-Za-z0-9])(?={_RUN}{{20}})(?!{_RUN}{{0,80}}?{_NAMED}\S)[A-Za-z0-9+/]{_RUN}*[A-Za-z0-9+/](?:={{1,2}}(?![A-Za-z0-9]))?"
CANDIDATE = f"{ASSIGNED}|{LONG}"
# Known forms as a part of their own, or both cases and digits throughout.
SHAPES = (
    r"(?<![A-Za-z0-9])(?:[0-9a-f]{20,}|[0-9A-F]{20,}|AKIA[0-9A-Z]+|eyJ[0-9A-Za-z]+|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12})(?![A-Za-z0-9])"
    r"|^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])[^.\s]+$"
)
PROSE = r"^(?:\p{L}\p{Ll}*|[0-9]{1,3})$"
VOTES = ("shaped", "named", "assigned")
FEATURES = (*VOTES, "quoted", "long", "digits")
BLOCK = 4096


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each array element with all before it, in steps that double."""

    def widen(held: Column, step: Column) -> Column:
        wider = F.transform(held, lambda x, i: F.when(i >= step, combine(x, F.get(held, i - step))).otherwise(x))
        return F.when(F.size(held) > step, wider).otherwise(held)

    return F.aggregate(F.array(*(F.lit(1 << i) for i in range(31))), values, widen)


def _found(text: Column, pattern: str, describe: Callable[[Column, Column, Column], dict[str, Column]]) -> Column:
    """``start``, ``end`` and the described fields of each match, from the match and the text before and after it."""

    def measure(parts: Column) -> Column:
        before = F.slice(parts["gaps"], F.lit(1), F.size(parts["matches"]))
        lengths = F.zip_with(parts["matches"], before, lambda m, g: (F.length(m) + F.length(g)).cast("bigint"))
        ends = running(lengths, lambda x, y: x + y)
        return F.struct(parts["matches"].alias("matches"), parts["gaps"].alias("gaps"), ends.alias("ends"))

    def place(parts: Column) -> Column:
        def row(match: Column, i: Column) -> Column:
            end, gaps = F.get(parts["ends"], i), parts["gaps"]
            fields = describe(match, F.get(gaps, i), F.get(gaps, i + 1))
            return F.struct((end - F.length(match)).alias("start"), end.alias("end"), *(c.alias(n) for n, c in fields.items()))

        return F.transform(parts["matches"], row)

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.struct(matches.alias("matches"), F.split(text, pattern, -1).alias("gaps"))
    return _let(_let(pieces, measure), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:|[1-9]?[0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))


def _is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""

    def luhn(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    backwards = F.regexp_extract_all(F.reverse(_digits(value)), F.lit("[0-9]"), F.lit(0))
    total = F.aggregate(F.transform(backwards, luhn), F.lit(0), lambda x, y: x + y)
    return F.when(F.length(_digits(value)).between(13, 19), total % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _base(text: Column) -> list[Column]:
    """Checked matches of the kinds with a fixed form."""
    checks = ((EMAIL, lambda value: F.lit(True)), (IP, _is_ip), (CARD, _is_card), (PHONE, _is_phone))
    return [F.filter(_found(text, p, lambda m, before, after, ok=ok: {"ok": ok(m)}), lambda s: s["ok"]) for p, ok in checks]


def _candidates(text: Column) -> Column:
    """Values assigned to secret words, and long mixed strings, with the features to judge them by."""

    def describe(match: Column, before: Column, after: Column) -> dict[str, Column]:
        sign = F.regexp_extract(match, f"^{_ASSIGN}", 0)
        opened = F.substring(match, F.length(sign) + 1, F.length(match))
        value = F.when(sign != "", F.regexp_replace(opened, "^[\"']", "")).otherwise(match)
        return {"fields": _let(F.struct(value.alias("value"), sign.alias("sign"), F.right(before, F.lit(40)).alias("lead"), opened.alias("opened")), lambda m: judge(m, after))}

    def judge(m: Column, after: Column) -> Column:
        value, named, lead = m["value"], m["sign"] != "", F.lower(m["lead"])
        count = F.length(_digits(value))
        quoted = F.when(named, m["opened"].rlike("^[\"']")).otherwise(lead.rlike("[\"']$")) & after.rlike("^[\"']")
        prose = m["sign"].rlike("[:：]\\s*$") & ~quoted & value.rlike(PROSE)  # as in "the key: patience"
        fields = {
            "size": F.length(value),
            "likely": named | (F.length(value) >= 20) & (count > 0) & value.rlike("[A-Za-z]"),
            "shaped": value.rlike(SHAPES),
            "named": named | lead.rlike(f"(?:^|[^a-z])(?:{SECRET_WORDS})[^a-z0-9]*$"),
            "assigned": F.when(named, ~prose).otherwise(lead.rlike("[=:]\\s*[\"']?$") & ~value.startswith("//")),
            "quoted": quoted,
            "long": F.length(value) >= 32,
            "digits": 5 * count >= F.length(value),
        }
        return F.struct(*(c.alias(n) for n, c in fields.items()))

    found = F.filter(_found(text, CANDIDATE, describe), lambda s: s["fields"]["likely"])
    return F.transform(found, lambda s: F.struct((s["end"] - s["fields"]["size"]).alias("start"), s["end"].alias("end"), *(s["fields"][n].alias(n) for n in FEATURES)))


class Classifier(NamedTuple):
    """Weight of each feature and offset of the log-odds that a candidate is a secret."""

    weights: tuple[float, ...]
    offset: float

    def accepts(self, candidate: Column) -> Column:
        odds = F.lit(self.offset)
        for name, weight in zip(FEATURES, self.weights):
            odds += F.when(candidate[name], weight).otherwise(0.0)
        return odds > 0


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a secret, with the labelers' reliabilities estimated from their agreement."""
    found = votes.mean(axis=1)
    for _ in range(rounds):
        yes, no = counts * found, counts * (1 - found)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        if_yes, if_no = (yes @ votes + 4) / (yes.sum() + 5), (no @ votes + 1) / (no.sum() + 5)
        odds = np.log(prior / (1 - prior)) + votes @ np.log(if_yes / if_no) + (1 - votes) @ np.log((1 - if_yes) / (1 - if_no))
        found = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return found


def fit_classifier(docs: DataFrame) -> Classifier:
    """Train on the feature counts of all candidates; without any, nothing is accepted."""
    listed = docs.select(F.explode(_candidates(F.coalesce("text", F.lit("")))).alias("c"))
    rows = listed.groupBy(*(F.col(f"c.{n}").alias(n) for n in FEATURES)).count().orderBy(*FEATURES).collect()
    if not rows:
        return Classifier((0.0,) * len(FEATURES), -1.0)
    x = np.array([[float(r[n]) for n in FEATURES] + [1.0] for r in rows])
    counts = np.array([float(r["count"]) for r in rows])
    wanted = vote_probabilities(x[:, : len(VOTES)], counts)
    beta, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(30):  # Newton steps of a lightly damped logistic regression
        p = 1 / (1 + np.exp(-x @ beta))
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta))
        beta -= np.linalg.solve(curve, x.T @ (share * (p - wanted)) + 1e-3 * beta)
    return Classifier(tuple(beta[:-1].tolist()), float(beta[-1]))


def _of_kind(kind: int, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")


def personal_data(text: Column, classifier: Classifier) -> Column:
    """Array of ``kind`` (position in ``KINDS``), ``start`` and ``end``, by kind, then start.

    Positions count code points; the end is exclusive.  Spans of one kind never
    overlap, those of different kinds may.
    """
    secrets = F.filter(_candidates(text), classifier.accepts)
    kinds = [_of_kind(no, spans) for no, spans in enumerate([*_base(text), secrets])]
    return F.when(text.rlike("[0-9@=:：]"), F.concat(*kinds)).otherwise(F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found`` (see :func:`personal_data`) of every document; null texts hold nothing."""
    classifier = fit_classifier(docs)
    return docs.select("doc_id", personal_data(F.coalesce("text", F.lit("")), classifier).alias("found"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with each span, or group of overlapping spans, replaced by the kind of its first."""

    def prepare(ordered: Column) -> Column:
        reach = running(F.transform(ordered, lambda s: s["end"]), F.greatest)
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
        return F.struct(ordered.alias("spans"), reach.alias("reach"), blocks.alias("blocks"))

    def write(parts: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            some = F.slice(parts["blocks"], first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.array_join(some, "").substr((start % BLOCK + 1).cast("int"), (end - start).cast("int"))

        def piece(span: Column, i: Column) -> Column:
            done = F.when(i == 0, F.lit(0).cast("bigint")).otherwise(F.get(parts["reach"], i - 1))
            label = F.concat(F.lit("<"), F.get(F.array(*map(F.lit, KINDS)), span["kind"]), F.lit(">"))
            return F.when((i > 0) & (span["start"] < done), "").otherwise(F.concat(cut(done, span["start"]), label))

        last = F.element_at(parts["reach"], -1)
        return F.concat(F.array_join(F.transform(parts["spans"], piece), ""), cut(last, F.length(text).cast("bigint")))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return F.when(F.size(spans) == 0, text).otherwise(_let(_let(ordered, prepare), write))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by ``<email>``, ``<secret>`` and so on; null texts stay null."""
    text = F.col("text")
    return docs.withColumn("text", _let(personal_data(text, fit_classifier(docs)), lambda spans: _masked(text, spans)))
