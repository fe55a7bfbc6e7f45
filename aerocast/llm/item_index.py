"""An inverted index of test items, searched with whole passages as queries.

Scores are BM25, divided for each item by the least score that a real overlap can have
(see ``least_overlap_score``). One bound, 1, then serves all items and loses none of them.
Postings come in blocks with their greatest score, and block-max WAND skips every block
that can't lift an item to the bound.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict

K1, B = 1.2, 0.75
POSTING_BLOCK = 32
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8  # of an item's shingles
RARE_SHARE = 0.05  # words in fewer of the items are rare
MIN_PART_OVERLAP = 0.5  # of the shingles of its question, and of its answer
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))


def question_and_answer(text: str, words: list[str]) -> tuple[list[str], list[str]]:
    """An item's words up to its last question mark, and after; without one, its halves."""
    at = len(words_of(text[: text.rfind("?") + 1]))
    if min(at, len(words) - at) < SHINGLE_WORDS:
        at = len(words) // 2
    return words[:at], words[at:]


class ItemIndex:
    """Items by their words; those of fewer than five are found as a whole sequence, without the search."""

    def __init__(self, items: list[tuple[int, str | None]]) -> None:
        texts = [(i, t, w) for i, t in sorted(items, key=lambda x: x[0]) if len(w := words_of(t)) >= SHINGLE_WORDS]
        self.ids = [i for i, *_ in texts]
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, t in items:
            if 0 < len(w := words_of(t)) < SHINGLE_WORDS:
                self.short[len(w)][tuple(w)].append(i)
        self.shingles = [shingles(w) for *_, w in texts]
        self.parts = [[s for part in question_and_answer(t, w) if (s := shingles(part))] for _, t, w in texts]
        self.span = max((len(w) for *_, w in texts), default=0)
        spread = Counter(x for *_, w in texts for x in set(w))
        mean = sum(len(w) for *_, w in texts) / max(len(texts), 1)
        postings = defaultdict(list)
        for n, (*_, words) in enumerate(texts):
            norm = K1 * (1 - B + B * len(words) / mean)
            scores = {x: math.log(1 + (len(texts) - spread[x] + 0.5) / (spread[x] + 0.5)) * f * (K1 + 1) / (f + norm)
                      for x, f in Counter(words).items()}
            least = least_overlap_score(scores, self.shingles[n])
            for x, score in scores.items():
                postings[x].append((n, score / least))
        self.items = {x: [n for n, _ in p] for x, p in postings.items()}
        self.scores = {x: [s for _, s in p] for x, p in postings.items()}
        self.most = {x: max(s) for x, s in self.scores.items()}
        self.block_most = {x: [max(s[a:a + POSTING_BLOCK]) for a in range(0, len(s), POSTING_BLOCK)]
                           for x, s in self.scores.items()}

        limit = max(1, RARE_SHARE * len(texts))
        self.rare = {x: list(zip(n, self.scores[x], strict=True)) for x, n in self.items.items() if len(n) <= limit}
        self.rare_need = [1 - 1e-9] * len(texts)
        for x in self.items.keys() - self.rare.keys():
            for n, score in zip(self.items[x], self.scores[x], strict=True):
                self.rare_need[n] -= score

    def may_hold_item(self, part: list[str]) -> bool:
        """Whether rare words alone leave some item in reach of the bound.

        All of an item's common words together are a bound on what they can add, so most
        passages are done after a few short lists.
        """
        seen = {}
        for x in self.rare.keys() & part:
            for n, score in self.rare[x]:
                seen[n] = seen.get(n, 0.0) + score
        return any(score >= self.rare_need[n] for n, score in seen.items())

    def retrieve(self, terms: set[str]) -> list[int]:
        """Positions of all items that score at least 1 for a passage with these indexed terms."""
        lists = [[self.items[x][0], 0, x] for x in terms]
        found = []
        while lists:
            lists.sort(key=lambda p: p[0])
            total, pivot = 0.0, None
            for at, (_, _, x) in enumerate(lists):
                total += self.most[x]
                if total >= 1 - 1e-9:
                    pivot = at
                    break
            if pivot is None:
                return found
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            ahead = [(p, bisect_left(self.items[p[2]], item, p[1])) for p in lists[: pivot + 1]]
            blocks = [(x, k // POSTING_BLOCK) for (_, _, x), k in ahead if k < len(self.items[x])]
            if sum(self.block_most[x][b] for x, b in blocks) < 1 - 1e-9:
                # no item before the end of the nearest of these blocks can reach the bound
                ends = [self.items[x][(b + 1) * POSTING_BLOCK - 1] if (b + 1) * POSTING_BLOCK <= len(self.items[x])
                        else self.items[x][-1] for x, b in blocks]
                after = [lists[pivot + 1][0]] if pivot + 1 < len(lists) else []
                to = max(item + 1, min([e + 1 for e in ends] + after))
            else:
                if sum(self.scores[x][k] for (_, _, x), k in ahead
                       if k < len(self.items[x]) and self.items[x][k] == item) >= 1 - 1e-9:
                    found.append(item)
                to = item + 1
            for p, k in ahead:
                k = bisect_left(self.items[p[2]], to, k)
                p[0], p[1] = (self.items[p[2]][k], k) if k < len(self.items[p[2]]) else (None, k)
            lists = [p for p in lists if p[0] is not None]
        return found

    def overlap(self, n: int, passage: set[tuple[str, ...]]) -> float:
        """Share of an item's shingles in a passage, or 0 if it, its question or its answer has too few."""
        share = len(self.shingles[n] & passage) / len(self.shingles[n])
        parts = all(len(s & passage) >= MIN_PART_OVERLAP * len(s) for s in self.parts[n])
        return share if share >= MIN_OVERLAP and parts else 0.0

    def matches(self, text: str | None) -> list[tuple[int, float]]:
        """Items found in a text, with the largest overlap of any of its passages.

        Passages are twice as long as the longest item and half overlap, so every item in
        the text lies wholly within one.
        """
        words, found = words_of(text), {}
        whole = [(i, 1.0) for n, known in self.short.items()
                 for held in known.keys() & set(zip(*(words[k:] for k in range(n)), strict=False)) for i in known[held]]
        if not self.span:
            return sorted(whole)
        common_only = min(self.rare_need) <= 0  # an item that common words alone can lift to the bound
        for at in range(0, max(len(words) - self.span, 1), self.span):
            part = words[at:at + 2 * self.span]
            if not (common_only or self.may_hold_item(part)):
                continue
            near = self.retrieve(self.items.keys() & part)
            passage = shingles(part) if near else set()
            for n in near:
                if (share := self.overlap(n, passage)) > found.get(n, 0):
                    found[n] = share
        return sorted(whole + [(self.ids[n], share) for n, share in found.items()])


def least_overlap_score(scores: dict[str, float], item: set[tuple[str, ...]]) -> float:
    """The least BM25 score of a passage that holds enough of an item's shingles.

    A passage can't lack a word that stands in more shingles than may be missing. Each
    other word that it lacks costs at least one shingle, so at worst it lacks the
    best-scoring of these, as many as shingles may be missing, or all if there are fewer.
    """
    missing = int(len(item) * (1 - MIN_OVERLAP) + 1e-9)
    spread = Counter(x for shingle in item for x in set(shingle))
    needed = sum(score for x, score in scores.items() if spread[x] > missing)
    others = sorted(score for x, score in scores.items() if spread[x] <= missing)
    return max(needed + sum(others[: max(len(others) - missing, 0)]), 1e-9)
