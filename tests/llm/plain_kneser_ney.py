"""Textbook reference implementation of interpolated modified Kneser-Ney smoothing."""

import math
from collections import Counter, defaultdict


class ReferenceKneserNey:
    def __init__(self, sequences, order):
        self.order = order
        counts = Counter(
            ngram for sequence in sequences for ngram in self.grams(sequence)
        )
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: next_counts.total()
            for context, next_counts in self.followers.items()
        }
        self.freed = {
            context: sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in next_counts.values()
            )
            for context, next_counts in self.followers.items()
        }

    def grams(self, sequence):
        padded = [None] * (self.order - 1) + list(sequence)
        return [
            tuple(padded[start : start + self.order]) for start in range(len(sequence))
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.totals:
            return lower_order_prob
        count = self.followers[context][ngram[-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def log10(self, sequence):
        return sum(
            math.log10(self.probability(ngram)) for ngram in self.grams(sequence)
        )


def discounts(n):
    if n[1] and n[2] and n[3] and n[4]:
        y = n[1] / (n[1] + 2 * n[2])
        estimates = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        if min(estimates) > 0:
            return 0, *estimates
    return 0, 0.5, 1, 1.5
