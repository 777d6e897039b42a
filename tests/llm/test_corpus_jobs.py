"""Each corpus operator against a plain version on small made-up rows, odd ones included."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from meterlake.llm import (
    decontamination,
    embedding_quality,
    labelled as labelled_rows,
    mixing,
    personal_data,
    quality_rules,
    repeated_passages,
    simhash_dedup,
    toxicity,
    url_filter,
    warc,
)
from meterlake.session import new_run_folder

SPACES = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id bigint, text string, source string, size string"


def words_of(text):
    return re.findall(SPACES, text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, shared passages and odd rows."""
    pick = random.Random(4)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choice(vocabulary) for _ in range(n))

    shared = prose(30)
    rows = [(i, prose(pick.choice([3, 40, 90]))) for i in range(60)]
    rows += [(100 + i, f"{prose(8)} {shared}\n{prose(9)}") for i in range(8)]
    long = prose(120)
    rows += [(200 + i, long) for i in range(5)] + [(210, long.upper()), (211, long + " end")]
    rows += [(300, None), (301, ""), (302, " \t\n"), (303, "x" * 50_000), (304, "go " * 30_000), (5, rows[5][1]), (None, prose(20)), (None, long)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a column whose name clashes with one that an operator adds."""
    return spark.createDataFrame([(i, t, None if i == 7 else f"s{(i or 0) % 3}", "kept") for i, t in texts], DOCS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def plain_print(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs, texts, nothing):
    prints = {(i, t): plain_print(t) for i, t in texts}
    group = {p: {p} for p in prints.values()}
    for p in list(group):
        for q in list(group):
            if group[p] is not group[q] and (p ^ q).bit_count() <= 3:
                group[p] |= group[q]
                for member in group[q]:
                    group[member] = group[p]
    ids = defaultdict(list)
    for (i, _), p in prints.items():
        ids[p] += [i] if i is not None else []
    least = {p: min((i for q in group[p] for i in ids[q]), default=None) for p in group}
    expected = sorted(str((i, f"{plain_print(t):016x}", least[plain_print(t)])) for i, t in texts)
    assert sorted(str(tuple(r)) for r in simhash_dedup.near_duplicates(docs).collect()) == expected
    assert simhash_dedup.near_duplicates(nothing).count() == 0


def test_links_at_three_bits_are_all_found(spark):
    pick = random.Random(9)
    prints = [pick.getrandbits(64) for _ in range(80)]
    prints += [p ^ sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 3, 4]))) for p in prints]
    prints += [p ^ (0b111 << shift) for p, shift in zip(prints, range(0, 60, 3))]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(dict.fromkeys(prints))]
    variants = simhash_dedup._variants(spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint"))
    links = variants.repartition("block", "variant").sortWithinPartitions("block", "variant").mapInArrow(simhash_dedup._links, "a bigint, b bigint")
    found = {frozenset(r) for r in links.collect()}
    near = {frozenset((i, j)) for i, p in rows for j, q in rows if i < j and ((p ^ q) & (1 << 64) - 1).bit_count() <= 3}
    assert found == near


def test_one_document_of_each_group_stays(docs, nothing):
    kept = simhash_dedup.keep_one_of_each(docs)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert ids[200] == 1 and not {201, 204, 210, 211} & set(ids)
    assert ids[300] == 1 and not {301, 302} & set(ids)
    assert ids[5] == 1 and ids[None] == 1
    assert simhash_dedup.keep_one_of_each(nothing).count() == 0


def test_repeated_passages_match_plain_search(docs, texts, nothing):
    first = {}
    for i, t in texts:
        words = words_of(t)
        for at in range(len(words) - 12):
            if i is not None:
                window = tuple(words[at : at + 13])
                first[window] = min(first.get(window, i), i)
    expected = []
    for i, t in texts:
        words, gone = words_of(t), set()
        for at in range(len(words) - 12):
            if i is not None and first[tuple(words[at : at + 13])] < i:
                gone.update(range(at, at + 13))
        expected.append(str((i, " ".join(w for n, w in enumerate(words) if n not in gone), len(words), len(gone))))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_repeated_passages_need_one_python_process_for_each_task(docs, capsys):
    repeated_passages.remove_repeated_passages(docs).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_benchmark_items_are_found_in_any_case(spark, docs, nothing):
    item = "what is the name of the old river that runs past seven towns and a quiet mill near the sea"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, "no id")], "item_id bigint, text string")
    added = [(900, f"some words {item.upper()}!! more words", "s", ""), (901, item.replace("what", "that"), "s", ""), (902, "the old river runs past towns", "s", "")]
    all_docs = docs.union(spark.createDataFrame(added, DOCS))
    found = {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in decontamination.find_benchmark_passages(all_docs, benchmark).collect()}
    assert (900, 1, 2, 1.0) in found
    assert {d for d, *_ in found} == {900, 901}
    clean = decontamination.drop_contaminated(all_docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count() + 1
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_passages_with_a_changed_word_are_found():
    pick = random.Random(3)
    items = [[f"w{pick.randrange(5_000)}" for _ in range(60)] for _ in range(400)]
    changed = [" ".join([*words[:at], "other", *words[at + 1 :]]) for words in items for at in [pick.randrange(60)]]
    found = decontamination.passages(pa.array(changed), decontamination.index_items([(i, " ".join(words)) for i, words in enumerate(items)]))
    assert {(i, i) for i in range(len(items))} == set(found)


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


PLAIN_KINDS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
]


def test_personal_data_matches_plain_patterns(spark, nothing):
    pick = random.Random(2)
    # invented fragments of addresses and numbers, joined at random
    parts = ["1", "22", "4111 1111 1111 1111", ".", "a", "@", "+", "-", " ", "(", "é", "😀", "\n", "255", "b.c", "_d@e.f", "+49 30 123456"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.choice([3, 20, 60])))) for i in range(500)]
    secret = "0123456789abcdef" * 2  # made up for the test
    rows += [(900, f'token = "{secret}"'), (901, None), (902, "x" * 100_000), (903, "1 " * 50_000), (904, "a@b.c_d " * 5_000)]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in personal_data.find_personal_data(made).collect()}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(made).collect()}
    for i, text in rows:
        base = [(k, m.start(), m.end()) for k, (p, ok) in enumerate(PLAIN_KINDS) for m in re.finditer(p, text or "") if ok(m[0])]
        assert [s for s in found[i] if s[0] < personal_data.BASE_KINDS] == base
        out, end = "", 0
        for start, stop, kind in sorted((a, b, k) for k, a, b in found[i]):
            if start >= end:
                out += text[end:start] + f"<{personal_data.KINDS[kind]}>"
            end = max(end, stop)
        assert masked[i] == (None if text is None else out + text[end:])
    assert masked[900] == 'token = "<secret>"'
    assert personal_data.mask_personal_data(nothing).count() == 0


def test_secrets_of_any_form_are_masked(spark):
    # credentials, addresses and texts are made up for the test
    cases = [
        ("aws_secret_access_key = wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "aws_secret_access_key = <secret>"),
        ("AWS_SECRET_ACCESS_KEY=wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY.", "AWS_SECRET_ACCESS_KEY=<secret>."),
        ("api key: 550e8400-e29b-41d4-a716-446655440000, thanks", "api key: <secret>, thanks"),
        ('password = "Summer2024!x9"', 'password = "<secret>"'),
        ('{"password": "hunter", "user": "bob"}', '{"password": "<secret>", "user": "bob"}'),
        ('dbPassword = "Summer2024!x9"', 'dbPassword = "<secret>"'),
        ('accessToken: "abc123XYZ"', 'accessToken: "<secret>"'),
        ("Passwort: Sommer2024!x9", "Passwort: <secret>"),
        ("su contraseña: Verano2024!x9", "su contraseña: <secret>"),
        ("您的密码：Xia2024!x9", "您的密码：<secret>"),
        ("La clave: paciencia y tiempo", "La clave: paciencia y tiempo"),
        ("the key: patience and time", "the key: patience and time"),
        ("monkey = banana", "monkey = banana"),
    ]
    plain = [(f"see https://www.example.com/a/b-c/{i}/some-page.html or photos/2024-{i}-of-the-sea.png",) * 2 for i in range(100)]
    for rows in (cases, cases + plain):
        made = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id bigint, text string")
        masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(made).collect()}
        assert [masked[i] for i in range(len(rows))] == [expected for _, expected in rows]


RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_url_rules_and_odd_urls(spark):
    urls = ["http://A.Example.ORG/es/1?x", "https://org/", "http://a.org", "x://b.com/de/2#t", None, "", "no scheme/de/", "http://notorg/es/", "://c.com/de/://d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/"), 1: ("org", "/", "org/"), 2: ("a.org", "", None), 3: ("b.com", "/de/2", "com/de/"),
        4: ("", "", None), 5: ("", "", None), 6: ("", "", None), 7: ("notorg", "/es/", None), 8: ("c.com", "/de/://d", "com/de/"),
    }
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_url_templates_follow_listed_pages(spark):
    rows = [(i, f"http://a.com/{'shop' if i % 2 else 'news'}/{i}/{'x' if i % 20 < 16 else 'y'}") for i in range(200)]
    rules = {f"a.com/{'shop' if i % 2 else 'news'}/{i}/": "block" if i % 2 else "allow" for i in range(100, 160)}
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).where("rule is null").collect()
    assert {(r.template.split("/")[1], r.verdict) for r in judged} == {("shop", "block"), ("news", "allow")}
    assert all(r.template.split("/")[2] == "*" for r in judged)


def test_url_templates_tell_deep_branches_apart(spark):
    rows = [(i, f"http://a.com/x/y/z/{'shop' if i % 2 else 'news'}/{i}") for i in range(200)]
    rules = {f"a.com/x/y/z/{'shop' if i % 2 else 'news'}/{i}": "block" if i % 2 else "allow" for i in range(100, 160)}
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).where("rule is null").collect()
    assert {(r.template, r.verdict) for r in judged} == {("/x/y/z/shop/*", "block"), ("/x/y/z/news/*", "allow")}


def test_url_branches_without_rules_follow_the_branch_above(spark):
    urls = [f"http://a.com/{part}/{age}/{i}" for part in ("shop", "news") for age in ("old", "new") for i in range(60)]
    trap = "http://a.com/news/" + "again/" * 3_000
    pages = spark.createDataFrame(list(enumerate([*urls, *[trap] * 6, *urls[:3]])), "page_id bigint, url string")
    judged = url_filter.judge_urls(pages, {"a.com/shop/old/": "block", "a.com/news/old/": "allow"}).where("rule is null").collect()
    assert len(judged) == 126
    assert {(r.path.split("/")[1], r.verdict) for r in judged} == {("shop", "block"), ("news", "allow")}


def plain_purities(paths, allowed):
    """Purity of each path of one host, by a walk down a tree of nested groups; ``allowed`` is None without a rule."""
    split = [[s for s in path.split("/") if s] for path in paths]
    seen = Counter((i, s) for segments in split for i, s in enumerate(segments))
    deep = Counter(i for segments in split for i in range(len(segments)))
    steps = [tuple(s if seen[i, s] >= 5 and seen[i, s] >= 0.01 * deep[i] else "*" for i, s in enumerate(segments)) for segments in split]
    known = [a for a in allowed if a is not None]
    purities = {}

    def listed(rows):
        found = [allowed[r] for r in rows if allowed[r] is not None]
        return len(found), sum(found)

    def differ(a, b):
        if not a[0] or not b[0]:
            return True
        share = (a[1] + b[1]) / (a[0] + b[0])
        return abs(a[1] / a[0] - b[1] / b[0]) > 1.96 * (share * (1 - share) * (1 / a[0] + 1 / b[0])) ** 0.5

    def walk(branches, depth, above):
        alike = []
        for name, rows in branches.items():
            others = [r for other, more in branches.items() if other != name for r in more]
            if not differ(listed(rows), listed(others)):
                alike.append(name)
        for name, rows in branches.items():
            n, good = listed([r for other in alike for r in branches[other]] if name in alike else rows)
            share = (good + 4 * above) / (n + 4)
            below = defaultdict(list)
            for r in rows:
                if len(steps[r]) == depth:
                    purities[r] = share
                else:
                    below[steps[r][depth]].append(r)
            walk(below, depth + 1, share)

    walk({"": range(len(paths))}, 0, (sum(known) + 1) / (len(known) + 2))
    return purities


def test_url_purities_match_a_walk_down_the_tree(spark):
    pick = random.Random(8)
    paths = ["".join(f"/{pick.choice(['a', 'b', 'c', str(i), ''])}" for _ in range(pick.randrange(5))) for i in range(400)]
    rules = {"x.com/a/b": "allow", "x.com/b/a": "block", "x.com/c": "allow", "x.com/c/b": "block", "x.com/a/a/c": "block"}
    pages = spark.createDataFrame([(i, f"http://x.com{p}") for i, p in enumerate(paths)], "page_id bigint, url string")
    judged = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    allowed = [None if judged[i].rule is None else rules[judged[i].rule] == "allow" for i in range(len(paths))]
    for i, purity in plain_purities(paths, allowed).items():
        assert judged[i].purity == pytest.approx(purity), paths[i]


def test_one_archive_is_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, None, hashlib.sha512(b"%d" % i).hexdigest() * 20) for i in range(200)], "page_id bigint, url string, html string")
    archives = warc.write_archives(pages.coalesce(1), new_run_folder(spark, "warc")).orderBy("length").limit(1)
    read = warc.read_archives(archives, archives.first().length // 5 + 1)
    assert read.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("kept", [b"", b"tail"])
def test_damaged_record_is_an_error(kept):
    record = warc.encode_record(1, "http://a", b"made up for the test" * 50, "A" * 32, None)
    broken = record[: len(record) // 2] + kept
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records_in_range(io.BytesIO(b"noise" + warc.MAGIC + broken), 0, len(broken) + 8))


@pytest.mark.parametrize("range_bytes", [97, 5_000, 1 << 25])
def test_warc_round_trip(spark, range_bytes):
    pages = [(i, f"http://a/{i}%20 é\r\n", "<p>same</p>" if i % 3 == 0 else f"<p>{i}é</p>" * i) for i in range(60)]
    pages += [(70, None, None), (71, "", ""), (None, "http://b", "<p>same</p>"), (57, "http://again", "<p>same</p>"), (72, "http://c", "z" * 200_000)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    archives = warc.write_archives(frame, new_run_folder(spark, "warc"))
    largest = {}
    for i, _, html in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    expected = []
    for i, url, html in pages:
        payload, last = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored = i == last
        expected.append((i, url, "response" if stored else "revisit", None if stored else last, digest, len(payload), payload if stored else None))
    assert sorted(map(str, map(tuple, warc.read_archives(archives, range_bytes).collect()))) == sorted(map(str, expected))
    assert warc.read_archives(warc.write_archives(frame.limit(0), new_run_folder(spark, "warc"))).count() == 0


def test_mix_meets_targets(spark, docs, texts, nothing):
    mixed = mixing.mix_sources(docs).collect()
    assert sorted(r["size"] for r in mixed) == sorted(len(words_of(t)) for _, t in texts)
    taken, target, own = Counter(), {}, Counter()
    for r in mixed:
        taken[r.source] += r.taken
        own[r.source] += r["size"]
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(own.values()))
    assert all(target[s] <= 3 * own[s] + 1e-6 for s in target)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(nothing).count() == 0
    many = spark.range(6_000).selectExpr("id doc_id", "repeat('w ', cast(1 + id % 50 as int)) text", "if(id % 3 = 0, 'a', 'b') source")
    for block_documents in (500, 20_000):
        sums = mixing.mix_sources(many, block_documents=block_documents).groupBy("source").agg({"taken": "sum", "target": "max"}).collect()
        assert all(abs(r["sum(taken)"] - r["max(target)"]) <= 50 for r in sums)


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 100, 0], [5, 2, 1]) == pytest.approx([200 * 5 / 7, 200 * 2 / 7, 0])
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents: bad ones hold made-up words of two families."""
    pick = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(pick.choice("aeiourstln") for _ in range(5)) for _ in range(pick.choice([30, 80]))]
        bad = i % 3 == 0
        for _ in range(4 if bad else 0):
            words[pick.randrange(len(words))] = "zzq" + pick.choice("aeiou")
        rows.append((i, " ".join(words), "s", ""))
        labels.append((i, int(not bad), int(bad)))
    rows += [(9_000, None, None, None), (9_001, "", "s", ""), (None, "w " * 40_000, "s", "")]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_sample_takes_a_repeated_document_once(labelled):
    docs, labels = labelled
    repeated = docs.union(docs.where("doc_id < 50")).union(docs.where("doc_id < 50"))
    once, again = (sorted(map(tuple, labelled_rows.sample(d, labels, "toxic", 100).collect())) for d in (docs, repeated))
    assert len(once) == 200 and again == once


def accuracy(rows, bad_is):
    held = [r for r in rows if r.held_out and (r.doc_id or 0) < 900]
    assert 100 < len(held) < 260
    return sum(r.predicted == (bad_is if r.doc_id % 3 == 0 else 1 - bad_is) for r in held) / len(held)


def test_toxicity_on_held_out_documents(labelled, nothing):
    docs, labels = labelled
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, 1) > 0.9
    assert toxicity.score_toxicity(nothing, labels.limit(0)).count() == 0


def test_quality_on_held_out_documents(labelled, nothing):
    docs, labels = labelled
    rows = embedding_quality.score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert accuracy(rows, 0) > 0.9
    assert embedding_quality.score_quality(nothing, labels.limit(0)).count() == 0


def test_quality_rule_statistics(docs, texts, labelled, nothing):
    _, labels = labelled
    expected = []
    for i, t in texts:
        words, lines = words_of(t), [line for line in (t or "").split("\n") if words_of(line)]
        windows = Counter(tuple(words[p : p + 5]) for p in range(len(words) - 4))
        covered = {p + k for p in range(len(words) - 4) if windows[tuple(words[p : p + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected.append(str((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered), failed)))
    rows = quality_rules.apply_quality_rules(docs, labels).collect()
    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert sorted(map(str, found)) == sorted(expected)
    assert not any(r.kept for r in rows if r.base_failed)
    assert quality_rules.apply_quality_rules(nothing, labels).count() == 0
