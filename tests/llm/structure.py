"""Brute-force statements of what the run detection, the line rules and the prefix trie return."""

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words):
    """Every ``(start, length, smallest period)`` by trying all periods."""
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period) and j > i:
                found.append((i, j - i + period, period))
            i = max(j, i + 1)
    inside = [(s, n, p) for s, n, p in found if any(q < p and t <= s and t + m >= s + n for t, m, q in found)]
    return sorted(set(found) - set(inside), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def line_counts(text):
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    words, threes, lines = WORD.findall(text), defaultdict(list), [x for x in text.split("\n") if WORD.search(x)]
    for i in range(len(words) - 2):
        threes[tuple(words[i:i + 3])].append(i)
    again = {i + k for at in threes.values() if len(at) > 1 for i in at for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def trie_of(conversations):
    """The nodes of ``{conv_id: ((role, text), ...)}`` as the trie returns them."""
    members, children, nodes, leaves, saved = defaultdict(list), defaultdict(list), [], {}, {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in sorted(members, key=len, reverse=True):
        children[node[:-1]] += [node] * (len(node) > 0)
        below, own = children[node], (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = own + sum(saved[c] for c in below)
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if conversations[c] == node)
        nodes.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]),
                      leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes
