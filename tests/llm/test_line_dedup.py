import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm import queries
from plumeline.llm.corpus import read_documents
from plumeline.llm.joins import MAX_BROADCAST_BYTES_KEY
from plumeline.llm.line_dedup import OverlapConfig, remove_common_blocks
from plumeline.llm.patience import align, find_common_blocks
from tests.llm.documents import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import configured


def line(name):
    return f"{name}: {generate_text(random.Random(name), 12)}"[:50].ljust(50, ".")


def make_text(line_names):
    return "\n".join(map(line, line_names.split()))


def run_line_dedup(spark, texts, config=OverlapConfig()):
    deduped_df = remove_common_blocks(documents(spark, enumerate(texts)), config)
    return [
        (row.text, row.source_ids) for row in deduped_df.orderBy("doc_id").collect()
    ]


def brute_force_line_dedup(docs, config):
    """Deduplicate by comparing each line with every matching line in earlier documents, without using alignment."""
    raw_lines = {
        doc_id: list(enumerate(text.encode().split(b"\n"))) for doc_id, text in docs
    }
    non_blank = {
        doc_id: [(n, content.strip()) for n, content in numbered if content.strip()]
        for doc_id, numbered in raw_lines.items()
    }
    lines = {
        doc_id: [content for _, content in numbered]
        for doc_id, numbered in non_blank.items()
    }
    line_index = defaultdict(list)
    removed = defaultdict(set)
    for doc_id in sorted(lines):
        for pos, content in enumerate(lines[doc_id]):
            line_index[content].append((doc_id, pos))
    for occurrences in line_index.values():
        for (earlier, a), (later, b) in itertools.combinations(occurrences, 2):
            if earlier == later:
                continue
            block = list(
                itertools.takewhile(
                    lambda pair: pair[0] == pair[1],
                    zip(lines[earlier][a:], lines[later][b:]),
                )
            )
            if (
                sum(len(content) + 1 for content, _ in block) >= config.block_bytes
                or lines[earlier] == lines[later]
            ):
                removed[later] |= {n for n, _ in non_blank[later][b : b + len(block)]}
    retained = {
        doc_id: [content for n, content in numbered if n not in removed[doc_id]]
        for doc_id, numbered in raw_lines.items()
    }
    return Counter(
        (doc_id, b"\n".join(doc_lines).decode())
        for doc_id, doc_lines in retained.items()
    )


def test_patience_diff_anchors_on_unique_items_then_fills_gaps():
    assert align("xA..Bq.C", "A..B.zC.") == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (6, 4),
        (7, 6),
    ]
    assert align("ABCDE", "DEABC") == [(0, 2), (1, 3), (2, 4)]
    assert find_common_blocks("ABxCD", "qABCD") == [range(1, 3), range(3, 5)]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcdefg", max_size=15), st.text("abcdefg", max_size=15))
def test_alignment_matches_equal_items_in_order(earlier, later):
    matches = align(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(matches))


def test_moved_and_repeated_blocks_are_not_split():
    assert find_common_blocks("ABCDE", "DEABC") == [range(0, 2), range(2, 5)]
    assert find_common_blocks("A.BCD.E", "x.EyA.BCDz") == [range(1, 3), range(4, 9)]
    assert find_common_blocks("pABq", "xAByABz") == [range(1, 3), range(4, 6)]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abcdefg", max_size=15), st.text("abcdefg", max_size=15))
def test_blocks_are_common_and_cover_every_shared_item_once(earlier, later):
    blocks = find_common_blocks(earlier, later)
    assert all(later[block.start : block.stop] in earlier for block in blocks)
    assert list(itertools.chain(*blocks)) == [
        pos for pos, item in enumerate(later) if item in earlier
    ]


def test_removes_long_duplicate_lines_regardless_of_order(spark):
    rng = random.Random(5)
    docs = [
        [f"n{rng.randrange(300)}" for _ in range(rng.randint(1, 30))] for _ in range(40)
    ]
    expected = [
        [name for name in names if all(name not in earlier for earlier in docs[:i])]
        for i, names in enumerate(docs)
    ]
    actual = run_line_dedup(spark, [make_text(" ".join(names)) for names in docs])
    assert [text for text, _ in actual] == [
        make_text(" ".join(names)) for names in expected
    ]


def test_removes_blocks_only_from_later_document(spark):
    texts = [
        make_text("a b c d") + "\nok",
        make_text("e f"),
        make_text("g b c h e") + "\nok",
        f"  {line('a')}\r\n\n{make_text('b i i')}",
        make_text("e f"),
    ]
    deduped = [
        (make_text("g h") + "\nok", [0, 1]),
        ("\n" + make_text("i i"), [0]),
        ("", [1]),
    ]
    assert run_line_dedup(spark, texts) == [(texts[0], []), (texts[1], []), *deduped]


@pytest.mark.parametrize("spares_phrases", [False, True])
def test_removes_high_frequency_passages_and_exact_duplicates(spark, spares_phrases):
    texts = [make_text(f"phrase own{n}") for n in range(400)] + [
        make_text(f"new{n} p q r s") for n in range(400)
    ]
    texts += [make_text("copy")] * 400
    with configured(spark, MAX_BROADCAST_BYTES_KEY, "0"):
        actual = run_line_dedup(
            spark,
            texts,
            OverlapConfig(passage_bytes=200) if spares_phrases else OverlapConfig(),
        )
    assert actual[::400] == [(text, []) for text in texts[::400]]
    assert actual[1:400] == [
        (texts[n], []) if spares_phrases else (make_text(f"own{n}"), [0])
        for n in range(1, 400)
    ]
    assert actual[401:800] == [(make_text(f"new{n}"), [400]) for n in range(1, 400)]
    assert actual[801:] == [("", [800])] * 399


def test_removes_block_spanning_page_boundaries_in_both_documents(spark):
    short_lines = [f"l{i}" for i in range(700)]
    texts = [
        "\n".join(short_lines),
        "\n".join(["first", *short_lines[133:690], "last"]),
    ]
    assert run_line_dedup(
        spark, texts, OverlapConfig(page_lines=16, passage_bytes=40)
    ) == [(texts[0], []), ("first\nlast", [0])]


def test_removes_duplicates_when_short_lines_first_occur_in_different_order(spark):
    items = [f"item {i}" for i in range(200)]
    texts = ["\n".join(items), *["\n".join(reversed(items))] * 99]
    assert run_line_dedup(spark, texts) == [
        (texts[0], []),
        (texts[1], []),
        *[("", [1])] * 98,
    ]


def test_removes_short_trailing_line_of_block(spark):
    texts = [
        f"ok\n{make_text('a b')}",
        f"{line('a')}\nok",
        f"{make_text('c a')}\nok\n{line('d')}",
    ]
    assert run_line_dedup(spark, texts) == [
        (texts[0], []),
        ("ok", [0]),
        (make_text("c d"), [0, 1]),
    ]


def test_removes_block_when_alignment_matches_its_lines_elsewhere(spark):
    block = "the first of two lines\nand the second one"
    texts = [f"the first of two lines\nx\n{block}\ny\nand the second one", block]
    assert run_line_dedup(spark, texts) == [(texts[0], []), ("", [0])]


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), OverlapConfig(rare_count=1, passage_bytes=2, page_lines=1)],
)
def test_removes_small_block_only_when_entire_documents_match(spark, overlap):
    unchanged_texts = [
        f"yes\nno\n{line('a')}",
        "no\nyes",
        "yes\nno",
        "yes",
        f"{line('b')}\nyes\nno",
        " ",
        " ",
    ]
    actual = run_line_dedup(
        spark, [*unchanged_texts, "yes\nno", " yes\r\nno", "yes"], overlap
    )
    assert actual == [
        *((text, []) for text in unchanged_texts),
        ("", [2]),
        ("", [2]),
        ("", [3]),
    ]


@pytest.mark.parametrize("n_different", [4, 40, 400])
@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(rare_count=8, page_lines=5)]
)
def test_matches_brute_force_on_short_lines(spark, n_different, overlap):
    rng = random.Random(n_different)
    items = [
        str(i).ljust(rng.choice([1, 3, 7, 15, 30, 31, 40]), "-")
        for i in range(n_different)
    ]
    docs = [items]
    for _ in range(80):
        source = rng.choice(docs)
        copied_lines = source[rng.randrange(len(source)) :][: rng.randint(1, 40)]
        docs.append(
            rng.choices(items, k=rng.randint(0, 12))
            + copied_lines
            + rng.choices(items, k=rng.randint(0, 12))
        )
    texts = ["\n".join(doc_lines) for doc_lines in docs]
    actual = Counter(
        enumerate(text for text, _ in run_line_dedup(spark, texts, overlap))
    )
    assert actual == brute_force_line_dedup(enumerate(texts), overlap)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_line_dedup(
        read_documents(spark, sample_dir).select("doc_id", "text").collect(),
        OverlapConfig(),
    )
    assert (
        to_multiset(queries.aligned_line_dedup(spark, sample_dir), "doc_id", "text")
        == expected
    )


def test_edge_case_documents_are_deduplicated_only_against_lower_ids(spark):
    rows = make_edge_case_documents()
    duplicate_text = rows[-1][1]
    deduped_df = remove_common_blocks(
        documents(
            spark,
            [*rows, (None, duplicate_text)],
            ["page", "source_ids", "_lines", "digest"],
        )
    )
    expected = Counter(
        (*row, "extra") for row in [*rows[:-1], (rows[-1][0], ""), (None, "")]
    )
    assert to_multiset(deduped_df, "doc_id", "text", "_lines") == expected
    assert remove_common_blocks(documents(spark, [])).collect() == []
