"""Personal data replaced by consistent made-up values.

Mail addresses, telephone numbers, IP addresses, card numbers and names after a
form of address are found by one pattern. Each distinct value gets a surrogate
that a secret key determines: of the same kind and format, names also of the same gender and
script. Distinct values keep distinct surrogates, and the same value gets the
same one in every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import tables
from starload.llm.tables import saved

# Forms of address, by the gender they tell.
TITLES = {"male": "Mr Herr Monsieur Señor г-н", "female": "Mrs Ms Miss Frau Madame Mme Señora Señorita г-жа"}
# Made-up persons' names, by gender and script.
FIRST_NAMES = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leo Martin Oscar Paul Simon Victor",
    ("female", "latin"): "Alma Bella Clara Diana Emma Flora Greta Helena Ida Julia Laura Maria Nora Olivia Rosa Sofia",
    ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
    ("female", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Кира Лариса Мария Нина Ольга Раиса Софья Юлия",
    ("male", "greek"): "Αλέξης Γιάννης Δημήτρης Ηλίας Κώστας Μάρκος Νίκος Πέτρος",
    ("female", "greek"): "Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Κατερίνα Μαρία Σοφία",
}
SURNAMES = {
    "latin": "Abel Berg Conti Duval Engel Fontana Garcia Holm Jansen Keller Lopez Moreau Novak Olsen Petit Romero",
    "cyrillic": "Абрамов Белов Власов Громов Дунаев Ежов Зимин Исаев Котов Лосев Мишин Носов Орлов Попов Рыбин Чехов",
    "greek": "Αγγέλου Βλάχου Γεωργίου Δήμου Ιωάννου Κώστα Μάρκου Νικολάου",
}
# Other scripts count as Latin.
SCRIPTS = {"cyrillic": r"\p{IsCyrillic}", "greek": r"\p{IsGreek}"}
# The host is one class of characters: a repeated group would use up the stack on long texts.
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
WORD = r"[\p{L}'’-]+"
NAME = rf"(?<!\p{{L}})(?:{'|'.join(' '.join(TITLES.values()).split())})\.? \p{{Lu}}[\p{{L}}'’-]+(?: \p{{Lu}}[\p{{L}}'’-]+)?"
ANY = f"{MAIL}|{ADDRESS}|{CARD}|{PHONE}|{NAME}"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Draws after which a surrogate may leave the format of its value.
FORMAT_ATTEMPTS = 20


def _kind(value: Column) -> Column:
    return (F.when(value.contains("@"), "mail").when(value.rlike(f"^(?:{ADDRESS})$"), "address")
            .when(value.rlike(r"^\p{L}"), "name").otherwise("number"))


def _draw(seed: Column, number: Column | int, choices: int) -> Column:
    """A number below ``choices`` that the seed and a counter determine."""
    return F.pmod(F.xxhash64(seed, F.lit(number) if isinstance(number, int) else number), F.lit(choices)).cast("int")


def _pick(words: str, seed: Column, number: int) -> Column:
    return F.element_at(F.array(*map(F.lit, words.split())), _draw(seed, number, len(words.split())) + 1)


def _same_format(value: Column, seed: Column) -> Column:
    """Other digits for digits and other letters for letters; signs stay."""
    def other(letter: Column, place: Column) -> Column:
        small = F.substring(F.lit(LETTERS), _draw(seed, place, 26) + 1, F.lit(1))
        return (F.when(letter.rlike("[0-9]"), _draw(seed, place, 10).cast("string")).when(letter.rlike("[a-z]"), small)
                .when(letter.rlike("[A-Z]"), F.upper(small)).otherwise(letter))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _with_check_digit(card: Column) -> Column:
    """The number with its last digit changed so that it passes the Luhn test of card numbers."""
    body = F.substring(card, F.lit(1), F.length(card) - 1)
    digits = F.regexp_replace(body, "[ -]", "")
    return F.concat(body, F.filter(F.split(F.lit("0123456789"), ""), lambda last: F.call_function("luhn_check", F.concat(digits, last)))[0])


def _candidate(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    """The surrogate of a value at its n-th attempt.

    However many values share a short format, free surrogates never run out: mail
    addresses grow with each attempt, IP addresses go on from the private to the
    reserved range, and after FORMAT_ATTEMPTS numbers grow and any IP address will do."""
    mail = F.concat(_same_format(F.substring_index(value, "@", 1), seed), F.substring(seed, F.lit(1), attempt), F.lit("@"),
                    _same_format(F.substring_index(F.substring_index(value, "@", -1), ".", 1), seed), F.lit(".example.org"))
    network = F.when(attempt == 0, 10).when(attempt < FORMAT_ATTEMPTS, 240 + _draw(seed, 3, 16)).otherwise(_draw(seed, 3, 256))
    address = F.concat_ws(".", network, *(_draw(seed, i, 256) for i in range(3)))
    prefix = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)  # the country stays
    number = F.concat(prefix, _same_format(F.substring(value, F.length(prefix) + 1, F.length(value)), seed))
    number = F.when(value.rlike(f"^(?:{CARD})$") & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), _with_check_digit(number)).otherwise(number)
    number = F.concat(number, F.translate(F.substring(seed, F.lit(1), attempt - FORMAT_ATTEMPTS), "abcdef", "012345"))
    chosen = F.when(kind == "mail", mail).when(kind == "address", address).when(kind == "number", number)
    for script in SURNAMES:
        written = value.rlike(SCRIPTS[script]) if script in SCRIPTS else ~value.rlike("|".join(SCRIPTS.values()))
        # After each collision a name gets one more part, so free names never run out.
        more = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.element_at(
            F.array(*map(F.lit, SURNAMES[script].split())), _draw(seed, i, len(SURNAMES[script].split())) + 1)), "-")
        chosen = chosen.when((kind == "surname") & written, more)
        for gender in TITLES:
            first = _pick(FIRST_NAMES[gender, script], seed, 0)
            chosen = chosen.when((kind == gender) & written, F.when(attempt == 0, first).otherwise(F.concat_ws("-", first, more)))
    return chosen


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value) rows.

    Surrogates of one kind are distinct and differ from every real value. Of
    values that draw the same one the smallest keeps it; the others draw again."""
    waiting = values.withColumn("attempt", F.lit(0))
    real = values.select("kind", F.col("value").alias("surrogate"))
    done = None
    while True:
        seed = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "value", "attempt"), 256)
        drawn = waiting.withColumn("surrogate", _candidate(F.col("kind"), F.col("value"), seed, F.col("attempt")))
        taken = real if done is None else real.union(done.select("kind", "surrogate"))
        winners = drawn.join(taken, ["kind", "surrogate"], "left_anti").groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        settled = saved(winners.select("kind", "value", "surrogate"), "surrogates")
        done = settled if done is None else done.union(settled)
        waiting = saved(waiting.join(settled, ["kind", "value"], "left_anti").withColumn("attempt", F.col("attempt") + 1), "collisions")
        if waiting.isEmpty():
            return done


def _replacements(mentions: DataFrame, key: str) -> DataFrame:
    """(mention, replacement) for distinct mentions. Names are replaced word by word,
    so that "Mr Smith" stays the same person as "Mr John Smith"."""
    words = F.split("mention", " ")
    gender = F.when(F.rtrim(F.regexp_replace(words[0], r"\.$", "")).isin(*TITLES["male"].split()), "male").otherwise("female")
    parts = F.when(_kind(F.col("mention")) != "name", F.array(F.struct(_kind(F.col("mention")).alias("kind"), F.col("mention").alias("value")))).when(
        F.size(words) == 2, F.array(F.struct(F.lit("surname").alias("kind"), words[1].alias("value")))).otherwise(
        F.array(F.struct(gender.alias("kind"), words[1].alias("value")), F.struct(F.lit("surname").alias("kind"), F.try_element_at(words, F.lit(3)).alias("value"))))
    split = mentions.select("mention", F.posexplode(parts).alias("place", "part")).select("mention", "place", "part.*")
    surrogates = surrogate_table(saved(split.select("kind", "value").distinct(), "personal-values"), key)
    joined = split.join(surrogates, ["kind", "value"]).groupBy("mention").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
    new = F.array_join(F.transform("parts", lambda part: part["surrogate"]), " ")
    return joined.select("mention", F.when(_kind(F.col("mention")) == "name", F.concat_ws(" ", words[0], new)).otherwise(new).alias("replacement"))


def _name_parts(new: Column) -> Column:
    """(word, surrogate) of the names among the mentions of a map, without their titles."""
    def parts(mention: Column) -> Column:
        return F.slice(F.zip_with(F.split(mention, " "), F.split(new[mention], " "),
                                  lambda word, surrogate: F.struct(word.alias("word"), surrogate.alias("surrogate"))), 2, 2)

    return F.array_distinct(F.flatten(F.transform(F.filter(F.map_keys(new), lambda mention: _kind(mention) == "name"), parts)))


def _later_mentions(piece: Column, names: Column) -> Column:
    """(text, named) for each word of a text and what is between them: parts of known names get their surrogates."""
    def until_dash(word: Column) -> Column:
        return F.concat(F.translate(word, "'’", "--"), F.lit("-"))

    def replaced(word: Column) -> Column:  # also in "Smith's" and "Smith-Jones"
        known = F.get(F.filter(names, lambda name: until_dash(word).startswith(until_dash(name["word"]))), F.lit(0))
        rest = F.substring(word, F.length(known["word"]) + 1, F.length(word))
        return F.struct(F.coalesce(F.concat(known["surrogate"], rest), word).alias("text"), known.isNotNull().alias("named"))

    return F.transform(F.regexp_extract_all(piece, F.lit(rf"{WORD}|[^\p{{L}}'’-]+"), F.lit(0)), replaced)


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``row`` (the columns of ``docs``), ``new_text`` and ``n_replaced``.

    A name found after a form of address is also replaced where its parts stand
    alone in the same document, and its parts keep their surrogates there.
    Texts without personal data, NULL and empty ones included, stay as they are."""
    found = docs.select(F.struct("*").alias("row"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found"))
    plain = F.coalesce(F.size("found"), F.lit(0)) <= 0
    values = F.array_sort(F.array_distinct("found"))
    sets = saved(found.where(~plain).select(values.alias("values")).distinct(), "mention-sets")
    replacements = _replacements(sets.select(F.explode("values").alias("mention")).distinct(), key)
    maps = saved(sets.select("values", F.explode("values").alias("mention")).join(replacements, "mention")
                 .groupBy("values").agg(F.map_from_entries(F.collect_list(F.struct("mention", "replacement"))).alias("new"))
                 .withColumn("names", _name_parts(F.col("new"))), "mention-maps")
    between = F.split(F.col("row")[text], ANY, -1)
    pieces = F.transform(between, lambda piece: F.when(F.size("names") > 0, _later_mentions(piece, F.col("names"))).otherwise(
        F.array(F.struct(piece.alias("text"), F.lit(False).alias("named")))))
    new_text = F.array_join(F.zip_with("pieces", F.transform("found", lambda mention: F.col("new")[mention]), lambda piece, new: F.concat(
        F.array_join(F.transform(piece, lambda part: part["text"]), ""), F.coalesce(new, F.lit("")))), "")
    named = F.size(F.filter(F.flatten("pieces"), lambda part: part["named"]))
    changed = found.where(~plain).withColumn("values", values).join(maps, "values").withColumn("pieces", pieces).select(
        "row", new_text.alias("new_text"), (F.size("found") + named).alias("n_replaced"))
    return changed.union(found.where(plain).select("row", F.col("row")[text], F.lit(0)))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data."""
    return replace_personal_data(tables.read(spark, folder, "documents"), key="corpus").select(
        "row.doc_id", F.col("new_text").alias("text"), "n_replaced")
