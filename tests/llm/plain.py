"""Brute-force reference implementations, kept simple and independent of the operators' code."""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import xxhash

from tests.llm.corpus import tokenize_words

Turn = tuple[str, str]


def fingerprint(text: str | None, width: int) -> int:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + width]).encode(), 42)
        for n in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_groups(simhashes: Iterable[int], distance: int) -> list[set[int]]:
    unvisited, groups = set(simhashes), []
    while unvisited:
        group = [unvisited.pop()]
        for simhash in group:
            neighbours = {
                other
                for other in unvisited
                if (simhash ^ other).bit_count() <= distance
            }
            unvisited -= neighbours
            group += neighbours
        groups.append(set(group))
    return groups


def simhash_rows(docs: Sequence[tuple], width: int, distance: int) -> list[tuple]:
    hashed_docs = [(doc_id, fingerprint(text, width)) for doc_id, text in docs]
    ids_by_hash = defaultdict(list)
    for doc_id, simhash in hashed_docs:
        if doc_id is not None:
            ids_by_hash[simhash].append(doc_id)
    group_ids = {}
    for group in hamming_groups(ids_by_hash, distance):
        group_ids |= dict.fromkeys(
            group, min(min(ids_by_hash[simhash]) for simhash in group)
        )
    rows = [
        (doc_id, simhash, None if doc_id is None else group_ids[simhash])
        for doc_id, simhash in hashed_docs
    ]
    return [
        (doc_id, f"{simhash:016x}", group_id, doc_id == group_id)
        for doc_id, simhash, group_id in rows
    ]


def trie_rows(conversations: Mapping[int, Sequence[Turn]]) -> list[tuple]:
    """Return one row per node of the conversation prefix trie.

    Each row holds the minimum member ID, depth, parent's minimum member ID, member count, child
    count, leaf count, bytes saved, and a digest of the conversation IDs that end at the node.
    """
    rows = []

    def visit(
        members: list[int], depth: int, parent: int | None, text: str
    ) -> tuple[int, int]:
        branches = defaultdict(list)
        for member in members:
            branches[tuple(conversations[member][depth : depth + 1])].append(member)
        terminal_digest = hashlib.sha256(
            ",".join(map(str, branches.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(ids, depth + 1, members[0], turn[1])
            for (turn,), ids in branches.items()
        ]
        n_leaves = sum(count for count, _ in child_stats) or 1
        bytes_saved = (len(members) - 1) * len(text.encode()) + sum(
            saved for _, saved in child_stats
        )
        rows.append(
            (
                members[0],
                depth,
                parent,
                len(members),
                len(child_stats),
                n_leaves,
                bytes_saved,
                terminal_digest,
            )
        )
        return n_leaves, bytes_saved

    if conversations:
        visit(sorted(conversations), 0, None, "")
    return rows


def generate_single_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    splits += [(prefix, suffix[1:]) for prefix, suffix in splits]
    return {
        prefix + char + suffix for prefix, suffix in splits for char in ("", *alphabet)
    } - {word}


def variant_rows(
    words: Iterable[str], length: int, count: int, dominance: int
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if n >= count and len(word) >= length
    }
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= dominance * counts[word]:
            corrections[word] = best

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]
