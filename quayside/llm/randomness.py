"""Statistical tests for whether a token was drawn at random from its alphabet, using only DataFrame functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.expressions import let, record, total

# Common key encodings, smallest alphabet first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "_-",
}

# Per-symbol counts are sparse for short tokens, so symbols are also counted in classes that are skewed in prose.
_COMMON_LETTERS = "etaoinshr"
_OTHER_LETTERS = "".join(sorted(set(ascii_lowercase) - set(_COMMON_LETTERS)))
_SYMBOL_CLASSES = (
    _COMMON_LETTERS,
    _OTHER_LETTERS,
    _COMMON_LETTERS.upper(),
    _OTHER_LETTERS.upper(),
    digits + "+/_-",
)


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding that contains all of the token's symbols, or null if there is none.

    Letter-only tokens are treated as base62, since letters alone are not evidence of a smaller alphabet.
    """
    candidates = (
        F.when(token.rlike(f"^[{alphabet}]++$"), name)
        for name, alphabet in ALPHABETS.items()
    )
    return F.coalesce(F.when(token.rlike("^[A-Za-z]++$"), "base62"), *candidates)


def randomness_p_values(token: Column, encoding: Column) -> Column:
    """Return a struct with one p-value per test.

    Each is roughly uniform for random tokens of two or more symbols, and near 0 for non-random tokens.
    """
    alphabet_map = F.create_map(
        *(
            item
            for name in ALPHABETS
            for item in (F.lit(name), _alphabet_struct(ALPHABETS[name]))
        )
    )

    def run_tests(alphabet: Column, codes: Column, counts: Column) -> Column:
        class_counts = F.transform(
            alphabet.classes,
            lambda members: total(F.transform(members, lambda i: F.get(counts, i))),
        )
        alphabet_size = F.size(counts)
        return record(
            symbols=_chi_squared_test(
                counts, F.array_repeat(1 / alphabet_size, alphabet_size), F.size(codes)
            ),
            classes=_chi_squared_test(class_counts, alphabet.shares, F.size(codes)),
            runs=_runs_test(codes, alphabet_size),
            serial=_serial_correlation_test(codes, alphabet_size),
        )

    def compute_p_values(alphabet: Column) -> Column:
        codes = F.transform(
            F.split(token, ""), lambda symbol: F.instr(alphabet.text, symbol) - 1
        )
        length = F.octet_length(token)
        counts = F.transform(
            alphabet.symbols,
            lambda symbol: length - F.octet_length(F.replace(token, symbol)),
        )
        return let(
            record(codes=codes, counts=counts),
            lambda stats: run_tests(alphabet, stats.codes, stats.counts),
        )

    return let(alphabet_map[encoding], compute_p_values)


def combine_p_values(p_values: Column) -> Column:
    """Combine the per-test p-values using Simes' method, which allows for positively correlated tests."""
    sorted_p_values = let(
        p_values,
        lambda p: F.sort_array(F.array(p.symbols, p.classes, p.runs, p.serial)),
    )
    return let(
        sorted_p_values,
        lambda values: F.array_min(
            F.transform(values, lambda p, i: p * F.size(values) / (i + 1))
        ),
    )


def _alphabet_struct(alphabet: str) -> Column:
    classes = [
        [i for i, symbol in enumerate(alphabet) if symbol in members]
        for members in _SYMBOL_CLASSES
    ]
    classes = [members for members in classes if members]
    return record(
        text=F.lit(alphabet),
        symbols=F.split(F.lit(alphabet), ""),
        classes=F.array(
            *(F.expr(f"array({', '.join(map(str, members))})") for members in classes)
        ),
        shares=F.lit([len(members) / len(alphabet) for members in classes]),
    )


def _chi_squared_test(counts: Column, expected_probs: Column, length: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    statistic = total(
        F.zip_with(
            counts,
            expected_probs,
            lambda observed, p: (observed - length * p) ** 2 / (length * p),
        )
    )
    dof = F.size(counts) - 1
    variance = 2 / (9 * dof)
    return _normal_sf((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _runs_test(codes: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value of a runs test on the lower and upper halves of the alphabet.

    Under the null hypothesis, each adjacent pair of symbols switches halves with probability 0.5.
    """
    in_lower_half = F.transform(codes, lambda code: 2 * code < alphabet_size)
    num_switches = let(
        in_lower_half,
        lambda flags: F.size(
            F.filter(flags, lambda flag, i: flag != F.get(flags, i - 1))
        ),
    )
    num_pairs = F.size(codes) - 1
    return 2 * _normal_sf(F.abs(2 * num_switches - num_pairs) / F.sqrt(num_pairs))


def _serial_correlation_test(codes: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation, using the uniform distribution's mean and variance."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    products = F.transform(
        codes,
        lambda code, i: (code - mean) * (F.coalesce(F.get(codes, i - 1), mean) - mean),
    )
    return 2 * _normal_sf(F.abs(total(products)) / variance / F.sqrt(F.size(codes) - 1))


def _normal_sf(z_score: Column) -> Column:
    """Approximate the standard normal survival function at ``z_score`` (Abramowitz and Stegun, 26.2.16)."""

    def approximate_sf(z: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(z))
        tail_prob = (
            0.3989423
            * F.exp(-z * z / 2)
            * let(t, lambda t: t * (0.4361836 + t * (-0.1201676 + t * 0.9372980)))
        )
        return F.abs((z < 0).cast("int") - tail_prob)

    return let(z_score, approximate_sf)
