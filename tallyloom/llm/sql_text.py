"""Helpers for expressions that are written as SQL strings because they nest many lambdas."""


def literal(text: str) -> str:
    """Quote and escape a string, such as a regular expression, as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`. The value is evaluated once, even if a lambda references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, step: str) -> str:
    """Build SQL for the running aggregates of the first 0, 1, ..., n of n integers.

    `step` combines the accumulator `so_far` (initially 0) with `item`. Appending copies the array, so the result
    is built in blocks of about sqrt(n) elements.
    """
    block_size = "(32 + int(sqrt(size(items))))"
    block_prefix = f"aggregate(slice(items, 1, skipped), 0, (so_far, item) -> {step})"
    append_step = f"(folds, item) -> array_append(folds, {let('so_far', 'element_at(folds, -1)', step)})"
    block_scan = f"aggregate(slice(items, skipped + 1, {block_size} - 1), array({block_prefix}), {append_step})"
    return let(
        "items",
        values,
        f"flatten(transform(sequence(0, size(items), {block_size}), skipped -> {block_scan}))",
    )
