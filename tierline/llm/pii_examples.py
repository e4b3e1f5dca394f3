"""Generate labelled sentences with synthetic PII and hard negatives, for training when no annotated data exists."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.names import text_literal
from tierline.llm.documents import evaluate_once
from tierline.llm.pii_candidates import luhn_sum


@dataclass(frozen=True)
class _ExampleTemplate:
    """Value formats for one category, and sentences with a `_` placeholder. Alternatives are separated by `|`.

    In `shapes`, `#` is a digit, `~` a letter, `^` a hexadecimal digit, and a trailing `=` the Luhn check digit.
    """

    kind: str | None
    shapes: str
    sentences: str


_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~~.org|~~~~~ at ~~~~ dot net|~~é~~.##@~~~~.fr|~ü~~~~@~~~~~~#.~~~~.de"
        "|~~~~ @ ~~~~~.com|~~~~##[at]~~~~[dot]co[dot]uk|~~ñ~@~~~~~~~.es",
        "Email: _|Write to _ for details.|Contact _.|Courriel : _|Correo: _|You can reach me, _, any time.",
    ),
    _ExampleTemplate(
        "ip",
        "2001:db8:^^^^:^^^^:^^^:^^^^:^^:^^^^|fe80::^^^^:^^^^:^^^^:^^^^|2001:db8::^^^^:^|2a0^:^^^^:^^::^"
        "|1##[.]##[.]#[.]1##|##.1##.##[.]##",
        "The client address is _.|Login from _ failed.|IP: _|Blocked host _ today.|Adresse _",
    ),
    _ExampleTemplate(
        "card",
        "###############=|#### #### #### ###=|####.####.####.###=|####-####-####-###=|3### ###### ####="
        "|####/####/####/###=|3#############=|4### #### #### ####",
        "Card number: _|Paid with Visa _ yesterday.|Kreditkarte _|Carte _|Tarjeta _|My card is _, thanks.",
    ),
    _ExampleTemplate(
        "phone",
        "(###) ###-####|###-###-####|###.###.####|0## #######|0# ## ## ## ##|0###/######|### ### ###|0#### ######"
        "|+1 (###) ###-####|+## ## ########|+##/###/#######|1-8##-###-####|###-####|##########|0##########",
        "Phone: _|Call _ after six.|Tel. _|Mobile _|Fax: _|Telefon _|Téléphone : _|Teléfono _|Please dial _.",
    ),
    _ExampleTemplate(
        None,
        "########|##########|############|################|###-#######-#######|~~-#######|####-####|978-#-###-#####-#"
        "|#-###-#####-#|#############|###-####",
        "Order _ has shipped.|Invoice no. _|ISBN _|Serial _|Tracking code: _|Ref _|SKU _|Rechnung Nr. _",
    ),
    _ExampleTemplate(
        None,
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|20##-0#-2# 1#:##:##|1#:##:##|#:##:##|20##0#1#",
        "Published on _.|Updated _ by staff.|From _ onwards|Stand: _",
    ),
    _ExampleTemplate(
        None,
        "#######|# ### ###|##.###.###|### ### ###|#.#######|####.####|#####|######.##|## ## ### # ####|###.###.###.###",
        "Total: _ EUR|About _ people live there.|Price _ €|It took _ ms.|_ views|A distance of _ km",
    ),
    _ExampleTemplate(
        None,
        f"#.#.####.###|1#.0.#####.####|#.##.#-####|{'^' * 40}|{'^' * 32}|^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
        'Version _ is out.|Build _|checksum = "_"|commit _',
    ),
    _ExampleTemplate(
        None,
        "~~~~ at ~~~~~~.com|~~~~~~~ at www.~~~~~.org|~~~~~ at ##.##|~~~ at #.#|~~~~ at ~~~.~~~~",
        "Visit _.|See the _ for more.|They _ each day.",
    ),
)
_NEUTRAL_SENTENCES = "_|It was _ and more.|Here: _.|Und dann _ mit uns.|(_)|Nous avons _, voilà.|Es _ y nada más."


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` rows of `text` and ground-truth `spans`. Every second row has no context cues."""

    def array_literal(values: list[str | None]) -> str:
        return f"array({', '.join(map(text_literal, values))})"

    def random_index(num_choices: str, *salts: object) -> str:
        return f"int(pmod(xxhash64(id, {seed}, {', '.join(map(str, salts))}), {num_choices}))"

    def random_choice(alternatives: str, salt: int) -> str:
        return f"split({alternatives}, '[|]')[{random_index(f'''size(split({alternatives}, '[|]'))''', salt)}]"

    alphabets = {
        "#": "0123456789",
        "~": "abcdefghijklmnopqrstuvwxyz",
        "^": "0123456789abcdef",
    }
    placeholder_cases_sql = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', 1 + {random_index(str(len(alphabet)), 0, 'n')}, 1)"
        for placeholder, alphabet in alphabets.items()
    )
    shape_sql = random_choice(
        f"{array_literal([template.shapes for template in _EXAMPLE_TEMPLATES])}[topic]",
        2,
    )
    cue_sentences_sql = f"{array_literal([template.sentences for template in _EXAMPLE_TEMPLATES])}[topic]"
    sentence_sql = random_choice(
        f"if(id % 2 = 0, {cue_sentences_sql}, {text_literal(_NEUTRAL_SENTENCES)})", 3
    )
    value_sql = f"array_join(transform(split({shape_sql}, ''), (mark, n) -> CASE mark {placeholder_cases_sql} ELSE mark END), '')"
    check_digit_sql = "string(pmod(-" + luhn_sum("replace(filled, '=', '0')") + ", 10))"
    span_sql = "struct(kind, instr(sentence, '_') - 1 AS start, instr(sentence, '_') - 1 + length(filled) AS end)"
    return (
        spark.range(num_rows)
        .withColumn("topic", F.expr(random_index(str(len(_EXAMPLE_TEMPLATES)), 1)))
        .withColumn(
            "kind",
            F.expr(
                f"{array_literal([template.kind for template in _EXAMPLE_TEMPLATES])}[topic]"
            ),
        )
        .withColumns({"sentence": F.expr(sentence_sql), "filled": F.expr(value_sql)})
        .select(
            evaluate_once(
                text=F.expr(
                    f"replace(sentence, '_', replace(filled, '=', {check_digit_sql}))"
                ),
                spans=F.expr(f"filter(array({span_sql}), span -> kind IS NOT NULL)"),
            )
        )
    )
