"""Build the suffix automaton of a reference text and use it to parse other texts into phrases from that reference."""

import numpy as np

# This byte never occurs in UTF-8, so no reference text contains it and it always counts as a separate phrase.
PADDING = 0xFF


def transitions(reference: bytes) -> np.ndarray:
    """Return the transitions as (state, byte, next state) rows. Paths from state 0 are exactly the substrings of `reference`.

    There are at most two states and three transitions per input byte (Blumer et al., 1985).
    """
    edges: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_link.append(0)
        max_length.append(max_length[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = edges[state][byte]
        if max_length[next_state] > max_length[state] + 1:
            edges.append(dict(edges[next_state]))
            suffix_link.append(suffix_link[next_state])
            max_length.append(max_length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = len(edges) - 1
            while state >= 0 and edges[state][byte] == next_state:
                edges[state][byte] = suffix_link[last]
                state = suffix_link[state]
    rows = [
        (state, byte, target)
        for state, targets in enumerate(edges)
        for byte, target in targets.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(automaton: np.ndarray, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in each column of `byte_matrix`, using greedy longest-match parsing against the reference text.

    A byte missing from the reference counts as one phrase. Each automaton step is vectorised across all columns.
    """
    sources, labels, targets = automaton.T
    alphabet = np.flatnonzero(np.bincount(labels))
    width = len(alphabet) + 1
    codes = np.zeros(256, np.uint8)
    codes[alphabet] = np.arange(1, width)

    # Row `code` of the table represents a new phrase starting with that code; the automaton's states follow.
    # Missing transitions therefore default to one of the first `width` rows, which starts a new phrase.
    table = np.tile(
        np.arange(width, dtype=np.int32) * width,
        (width + targets.max(initial=0) + 1, 1),
    )
    table[width + sources, codes[labels]] = (width + targets) * width
    table[codes[labels[sources == 0]]] = table[width + targets[sources == 0]]

    table = table.ravel()
    states = np.zeros(byte_matrix.shape[1], np.int32)
    phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
    for input_codes in np.frombuffer(
        byte_matrix.tobytes().translate(codes.tobytes()), np.uint8
    ).reshape(byte_matrix.shape):
        states = table.take(states + input_codes)
        phrase_counts += states < width * width
    return phrase_counts
