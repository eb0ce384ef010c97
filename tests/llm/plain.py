"""Simple, unoptimized reference implementations used to compute expected results."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest


def brute_force_window_dedup(rows: list[tuple], window_size: int) -> Counter:
    """Remove byte windows seen under a lower doc id; return counts of (doc id, retained bytes, removed spans)."""
    encoded_docs = [
        (doc_id, None if text is None else text.encode()) for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if None not in row):
        for start in range(len(text) - window_size + 1):
            min_id_by_window.setdefault(text[start : start + window_size], doc_id)
    result = Counter()
    for doc_id, text in encoded_docs:
        if doc_id is None or text is None:
            result[doc_id, text, ()] += 1
            continue
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if min_id_by_window[text[start : start + window_size]] < doc_id:
                removed_mask[start : start + window_size] = b"\1" * window_size
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        result[
            doc_id, retained_bytes, tuple((span[0], span[-1] + 1) for span in spans)
        ] += 1
    return result


def reference_fingerprint(text: str | None) -> int:
    """Compute the unsigned SimHash of the text's four-word shingles."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def min_component_ids(ids: list[int | None], adjacency: np.ndarray) -> list[int | None]:
    """Return the minimum id in each node's connected component, given an adjacency matrix."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                new_neighbors = (
                    set(np.flatnonzero(adjacency[stack.pop()]).tolist()) - visited
                )
                visited |= new_neighbors
                stack += new_neighbors
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [component_ids[node] for node in range(len(ids))]
