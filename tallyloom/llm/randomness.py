"""Statistical tests, as SQL expressions, of whether a token's characters are uniform and independent."""

import string

from tallyloom.llm.sql_text import let, literal

_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Encoding alphabets, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE_62,
    "base64": _BASE_62 + "+/",
    "base64url": _BASE_62 + "-_",
}


def infer_encoding(token: str) -> str:
    """Return SQL for the (name, alphabet) of the smallest encoding that covers the token, or null if none does."""
    cases = (
        f"WHEN translate({token}, {literal(alphabet)}, '') = '' THEN struct('{name}' AS name, '{alphabet}' AS alphabet)"
        for name, alphabet in ALPHABETS.items()
    )
    return f"CASE {' '.join(cases)} END"


def randomness_tests_sql(token: str, alphabet: str) -> str:
    """Return SQL for the p-values of four randomness tests. A small p-value suggests the token is not random.

    1. Chi-squared test of uniformity over the alphabet.
    2. Chi-squared test over character classes (digits, uppercase, other), which has power even when the token is
       too short to repeat a character.
    3. Runs test on the lower and upper halves of the alphabet.
    4. Lag-1 serial correlation test.
    """
    centred = f"transform(split({token}, ''), symbol -> instr({alphabet}, symbol) - (length({alphabet}) + 1) / 2)"
    sample = f"struct(double(length({token})) AS n, double(length({alphabet})) AS k, {centred} AS x)"

    def count_chars(text: str, char_class: str) -> str:
        return f"(length({text}) - length(regexp_replace({text}, '{char_class}', '')))"

    occurrences = f"t.n - length(replace({token}, symbol))"
    sum_of_squares = f"aggregate(split({alphabet}, ''), 0D, (total, symbol) -> total + pow({occurrences}, 2))"
    standardised = f"(t.k / t.n * {sum_of_squares} - t.n - (t.k - 1)) / sqrt(2 * (t.k - 1) * (t.n - 1) / t.n)"
    # Low cell counts make the statistic more skewed than usual; these degrees of freedom match its skewness.
    degrees_of_freedom = "4 * (t.k - 1) * t.n * (t.n - 1) / pow(t.k + 2 * t.n - 6, 2)"
    wilson_hilferty_z = f"(cbrt(1 + {standardised} * sqrt(2 / freedom)) - 1 + 2 / (9 * freedom)) / sqrt(2 / (9 * freedom))"
    p_uniformity = _normal_upper_tail_sql(
        let("freedom", degrees_of_freedom, wilson_hilferty_z)
    )

    class_terms = (
        f"coalesce(try_divide(pow({count_chars(token, char_class)}, 2) * t.k / t.n, {count_chars(alphabet, char_class)}), 0)"
        for char_class in ("[0-9]", "[A-Z]", "[^0-9A-Z]")
    )
    chi_squared_tail = (
        f"if(t.k > 36, exp(-chi / 2), 2 * {_normal_upper_tail_sql('sqrt(chi)')})"
    )
    p_classes = let(
        "chi", f"greatest(0D, {' + '.join(class_terms)} - t.n)", chi_squared_tail
    )

    def abs_sum_adjacent(term: str) -> str:
        return f"abs(aggregate(sequence(1, size(t.x) - 1), 0D, (total, i) -> total + {term}))"

    p_runs = _normal_upper_tail_sql(
        f"({abs_sum_adjacent('sign(t.x[i - 1] * t.x[i])')} - 1) / sqrt(t.n - 1)"
    )
    p_serial = _normal_upper_tail_sql(
        f"{abs_sum_adjacent('t.x[i - 1] * t.x[i]')} * 12 / (t.k * t.k - 1) / sqrt(t.n - 1)"
    )
    return let(
        "t",
        sample,
        f"array({p_uniformity}, {p_classes}, least(1D, 2 * {p_runs}), 2 * {p_serial})",
    )


def combine(p_values: str) -> str:
    """Return SQL that combines p-values with Tippett's minimum-p method, which assumes independent tests."""
    return let("tests", p_values, "1 - pow(1 - array_min(tests), size(tests))")


def _normal_upper_tail_sql(z: str) -> str:
    """Return SQL for the standard normal upper-tail probability, using Page's approximation (within 0.0002)."""
    return let("z", z, "1 / (1 + exp(z * (1.5976D + 0.070566D * z * z)))")
