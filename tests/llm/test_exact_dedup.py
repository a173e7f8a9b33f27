import hashlib
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from stayrisk.llm import exact_dedup
from stayrisk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stayrisk.llm.radix_trie import RadixTrie
from tests.llm.support import EDGE_CASE_TEXTS, lower, generate_text, to_sorted_tuples


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=7).map(str.encode)),
    st.sampled_from([0, 2000, 10**6]),
)
def test_trie_accepts_or_rejects_duplicate_keys_consistently(keys, max_bytes):
    trie = RadixTrie(max_bytes)
    outcomes_by_key = defaultdict(set)
    for index, key in enumerate(keys):
        outcomes_by_key[key].add(trie.insert(key, (-index,), 2, index))
    assert all(len(outcomes) == 1 for outcomes in outcomes_by_key.values())
    terminals = dict(trie.items())
    assert set(terminals) == {
        key for key, outcomes in outcomes_by_key.items() if outcomes == {None}
    } and bool(terminals) == bool(keys)
    for key, terminal in terminals.items():
        senders = [index for index, other_key in enumerate(keys) if other_key == key]
        assert (terminal.smallest, terminal.copies, terminal.senders) == (
            (-senders[-1],),
            2 * len(senders),
            senders,
        )


def assert_duplicate_groups(actual, rows, normalise, select_keep_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256(normalise(text).encode()).digest()].append(doc_id)
    keep_ids = {
        digest: select_keep_id((id for id in ids if id is not None), default=None)
        for digest, ids in groups.items()
    }
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.keep_id, row.group_size, row.sha256) for row in actual
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        (row.sha256, row.doc_id) for row in actual if row.kept
    ) == to_sorted_tuples(keep_ids.items())


def test_handles_edge_case_rows_and_empty_input(documents):
    assert_duplicate_groups(
        find_exact_duplicates(documents(EDGE_CASE_TEXTS)).collect(),
        EDGE_CASE_TEXTS,
        lambda text: text or "",
        min,
    )
    assert_duplicate_groups(
        find_exact_duplicates(
            documents(EDGE_CASE_TEXTS), "largest", fold_case=True
        ).collect(),
        EDGE_CASE_TEXTS,
        lower,
        max,
    )
    assert find_exact_duplicates(documents([])).collect() == []


def test_duplicate_groups_are_correct_with_spilled_subtrees_and_hot_key(
    documents, as_if_large
):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "shared start "
            + generate_text(rng.randrange(600) if doc_id % 3 else 0, 12),
        )
        for doc_id in range(3000)
    ]
    assert_duplicate_groups(
        find_exact_duplicates(documents(rows), trie_bytes=20_000).collect(),
        rows,
        str,
        min,
    )


def test_large_text_in_every_partition_is_deduplicated_in_two_passes(
    documents, as_if_large, monkeypatch
):
    request_counts = []
    original_consult_tries = exact_dedup._consult_tries

    def count_requests(requests, address, **options):
        request_counts.append(requests.count())
        return original_consult_tries(requests, address, **options)

    monkeypatch.setattr(exact_dedup, "_consult_tries", count_requests)
    rows = [
        (
            index or None,
            generate_text(index, 5) if index % 3 else generate_text(0, 2000),
        )
        for index in range(900)
    ]
    assert_duplicate_groups(
        find_exact_duplicates(documents(rows).repartition(25), "largest").collect(),
        rows,
        str,
        max,
    )
    assert len(request_counts) == 2 and 1 < request_counts[1] <= 5


def test_drop_exact_duplicates_keeps_one_full_row_per_text(documents):
    docs_df = documents(EDGE_CASE_TEXTS)
    deduped_df = drop_exact_duplicates(docs_df, "largest", fold_case=True)
    assert deduped_df.dtypes == docs_df.dtypes
    rows = deduped_df.collect()
    assert Counter(lower(row.text) for row in rows) == Counter(
        {lower(text) for _, text in EDGE_CASE_TEXTS}
    )
    assert {
        (2, ""),
        (5, "ONE"),
        (12, generate_text(2, 120)),
        (None, generate_text(5, 60)),
    } <= {row[:2] for row in rows}
