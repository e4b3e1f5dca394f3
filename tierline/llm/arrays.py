"""SQL expression builders for array operations that Spark does not provide."""


def running(array_expr: str, combine_template: str = "{} + {}") -> str:
    """Return SQL for a prefix scan over `array_expr`, by default a cumulative sum.

    `combine_template` is a SQL template that combines two non-negative numbers. Each step doubles the lookback
    offset (Hillis-Steele scan). Appending totals one at a time would be quadratic, because every append copies
    the array.
    """
    combine_expr = combine_template.format(
        "total", "coalesce(get(totals, place - shiftleft(1, step)), 0)"
    )
    return f"""
        transform(array({array_expr}), terms -> aggregate(
            sequence(0, int(log2(greatest(size(terms), 1)))),
            terms,
            (totals, step) -> transform(totals, (total, place) -> {combine_expr})))[0]"""
