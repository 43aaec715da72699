"""Synthetic training data for the PII detector, for users without their own labeled examples.

All names and numbers are fake: Spark fills the templates below with characters chosen by hash.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.pii_candidates import extract_digits, luhn_remainder

# Template placeholders: any digit, a digit 2-9, a hex digit, a letter. `!` is a Luhn check digit.
_PLACEHOLDERS = {
    "#": string.digits,
    "N": "23456789",
    "X": "0123456789abcdef",
    "?": "aeilmnorst",
}

# Each entry is (PII kind or "" for negative examples, value formats, prefixes, suffixes).
_TEMPLATES = (
    (
        "email",
        "???? at ?????? dot com|???.????? [at] ???? [dot] org|?????##(at)?????.de|???? @ ????.net"
        "|?????? AT ????? DOT edu|????[at]???.????.fr|????? (at) ???????? (dot) co (dot) uk",
        "||write to |e-mail: |contact |reach me, |courriel : |correo ",
        "|.|,| for details",
    ),
    (
        "",
        "look at the dot product|stared at that dot again|arrive at 10.30|sold at #.##"
        "|?????? at ??? dot ?????|???? at ????? dot ????|## @ #.##",
        "|we |they |please ",
        "|.|,| each",
    ),
    (
        "ip",
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX|2XXX:XXX::XXXX|fe80::XXXX:XXff:feXX:XXXX"
        "|2XXX:XXX:X:XX::X|2XXX:XXXX:X:X:XXX:XXXX:XX:XXXX",
        "||IP |client |last login from |address: |host ",
        "|.|,| port",
    ),
    (
        "",
        "1#:3#:5#|0#:1#:2#:###|#:#:#|##:##:##|ace::add|##::#",
        "||at |time |score |host ",
        "|.| UTC",
    ),
    (
        "card",
        "4### #### #### ###!|5###-####-####-###!|4##############!|37## ###### ####!"
        "|4###.####.####.###!|#### #### #### ####|################|################",
        "||||card |card number: |Visa |paid with |carte |Kreditkarte |tarjeta ",
        "||.|,| exp 0#/2#| 0# 2# ###",
    ),
    (
        "",
        "################|####-####-####-####|###############|N#########|N##-###-####|0#########"
        "|978-#-###-#####-#|#### #### #### ####|N##.###.####",
        "order |order no. |invoice |ISBN |serial number |tracking code |ticket |ref: |id=|build "
        "|checksum |timestamp |commande |Rechnung |pedido |0.|/items/",
        "|.|,| was sent",
    ),
    (
        "phone",
        "(N##) N##-####|N##-N##-####|N##.N##.####|1-8##-N##-####|0# ## ## ## ##|0#.##.##.##.##"
        "|0## #### ####|0#### ######|(0##) #######",
        "|||call |call us on |Tel. |phone: |fax |mobile |téléphone : |Handy ",
        "|.|,| today",
    ),
    (
        "phone",
        "N#########|0#########|0##########|N##-####|6## ### ###|9## ## ## ##|N## N## ####",
        "call |call me on |Tel. |phone: |phone number is |fax |mobile |cell |llame al |Telefon ",
        "|.|,| today",
    ),
    (
        "",
        "20##-0#-1#|19##-1#-2# 1#|1#.0#.20##|19##-20##|19## - 20##|19## 19## 20## 20##|20##0#1#"
        "|#.######|##.####|#.#.##.####|# ## # ## #|## ## ## ##|###-###|N######|N#######"
        "|N########|1#########|N#########|1############|0000 0000 0000 0000|(19##) ###-###",
        "||||on |from |since |in |about |version |pages |date: ",
        "|.|,| and",
    ),
    (
        "",
        "N ### ###|N## ### ###|N.###.###|N##.###.###|N#######|N#####.##",
        "|total |population |a sum of |$|€|about ",
        "|.| EUR| people| km| bytes| units| €",
    ),
)
_FILLER = "|??? |?????? ?? |???, ????? ??????? |????????. ??? ???? ?? ????? "


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 12_000
) -> DataFrame:
    """Generate `num_rows` deterministic examples of `text` and `spans` (`kind`, `start`, `end`)."""
    templates = F.array(*[F.lit(list(template)) for template in _TEMPLATES])
    template = templates[(F.col("id") % len(_TEMPLATES)).cast("int")]
    parts_df = spark.range(num_rows).select(
        template[0].alias("kind"),
        _fill_random_template(template[1], "value").alias("value"),
        F.concat(
            _fill_random_template(F.lit(_FILLER), "lead"),
            _choose_by_hash(template[2], "before"),
        ).alias("before"),
        F.concat_ws(
            " ",
            _fill_random_template(template[3], "after"),
            _fill_random_template(F.lit(_FILLER), "tail"),
        ).alias("after"),
    )
    check_digit = (
        10 - luhn_remainder(extract_digits(F.translate("value", "!", "0")))
    ) % 10
    value = F.replace("value", F.lit("!"), check_digit.cast("string"))
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts_df.select(
        F.concat("before", value, "after").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"] != "").alias("spans"),
    )


def _choose_by_hash(options: Column, salt: str) -> Column:
    options = F.split(options, r"\|")
    return options[F.pmod(F.hash("id", F.lit(salt)), F.size(options))]


def _fill_random_template(templates: Column, salt: str) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        hash_value = F.hash("id", F.lit(salt), position)

        def add_branch(acc: Column, placeholder: str) -> Column:
            alphabet = _PLACEHOLDERS[placeholder]
            replacement = F.substring(
                F.lit(alphabet), F.pmod(hash_value, F.lit(len(alphabet))) + 1, 1
            )
            return F.when(char == placeholder, replacement).otherwise(acc)

        return reduce(add_branch, _PLACEHOLDERS, char)

    return F.array_join(
        F.transform(F.split(_choose_by_hash(templates, salt), ""), fill_placeholder), ""
    )
