"""Column expressions shared by the jobs: text typing, exact rounding, labels."""

from starmart.functions.parsing import (
    blank_to_null, date_key_to_date, parse_date_key, parse_money, parse_number, parse_whole,
    pad_zip, payment_label, too_long,
)
from starmart.functions.rounding import ratio_half_up, differs
