"""Names of persons after a title, and given names by gender and script.

A title is followed by a surname or by a given name and a surname. The gender of a
given name is that of the lists below, else that of the title, else it is taken
from the last letter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEMALE, MALE, SURNAME = "female", "male", "surname"
FEMALE_TITLES = r"Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme"
MALE_TITLES = r"Mr|Herr|Señor|Sr|Monsieur"
# Words that begin a sentence: after "Dr.", "Prof." or "Sr." they show that the title ended the one before.
STARTERS = ("He|She|It|They|We|You|I|The|A|This|That|These|Those|His|Her|Their|Our|My|Its|There|Then|When|While|After|Before|But|And|So|If|As|At|For|"
            "From|With|However|What|Who|Why|How|Where|Nobody|Everyone|Er|Sie|Es|Wir|Ich|Der|Die|Das|Ein|Eine|Und|Aber|Im|Mit|Nach|Wenn|Als|"
            "Il|Elle|Ils|Elles|Nous|Vous|Je|Les|Une|Et|Mais|Dans|Ce|Cette|El|Ella|Ellos|Los|Las|Una|Pero|Este|Esta")
TITLES = rf"\b(?:(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof)\b(?<!\bSr|\bDr|\bProf)\.? |(?:Sr|Dr|Prof)\b(?: |\. (?!(?:{STARTERS})\b)))"
NAME = TITLES + r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"

# Given names by a pattern of their script.
GIVEN_NAMES = {
    r"^\p{IsLatin}": {
        FEMALE: ("Alice Amelia Andrea Anna Beatriz Camille Carla Carmen Caroline Charlotte Clara Claire Elena Elisa Emily Emma Eva Florence "
                 "Hannah Helen Ingrid Irene Isabel Jane Johanna Julia Karin Katharina Laura Lena Louise Lucia Margaret Maria Marie Marta "
                 "Mary Nina Nora Olivia Paula Petra Rachel Rosa Ruth Sabine Sarah Silvia Sofia Sophie Susan Teresa Ursula Victoria").split(),
        MALE: ("Adrian Albert Alexander Andreas Anton Antonio Arthur Bernard Carlos Charles Daniel David Diego Edward Emil Felix Fernando "
               "Frank George Hans Henri Henry Hugo Jack Jacques James Javier John Jorge Joseph Juan Julien Karl Klaus Lucas Luis Marc "
               "Martin Michael Miguel Oliver Oscar Otto Pablo Paul Peter Philippe Pierre Ralph Robert Samuel Stefan Thomas Victor Walter William").split(),
    },
    r"^\p{IsCyrillic}": {
        FEMALE: "Анна Вера Дарья Елена Ирина Ксения Лариса Мария Надежда Наталья Ольга Полина Светлана Софья Татьяна Юлия".split(),
        MALE: "Александр Андрей Антон Борис Виктор Владимир Дмитрий Иван Константин Максим Михаил Николай Олег Павел Роман Сергей".split(),
    },
    r"^\p{IsGreek}": {
        FEMALE: "Αγγελική Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Ιωάννα Κατερίνα Μαρία Σοφία".split(),
        MALE: "Αλέξανδρος Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παύλος Πέτρος".split(),
    },
}


def _listed(word: Column, gender: str) -> Column:
    return word.isin([name for lists in GIVEN_NAMES.values() for name in lists[gender]])


def name_words(text: Column) -> Column:
    """The words of all names after a title, as an array of structs: kind (FEMALE, MALE or SURNAME) and word."""
    def words(match: Column) -> Column:
        word = F.split(F.regexp_replace(match, f"^{TITLES}", ""), " ")
        first, last = F.get(word, F.lit(0)), F.get(word, F.size(word) - 1)
        gender = (F.when(_listed(first, FEMALE), FEMALE).when(_listed(first, MALE), MALE)
                  .when(match.rlike(rf"^(?:{FEMALE_TITLES})\b"), FEMALE).when(match.rlike(rf"^(?:{MALE_TITLES})\b"), MALE)
                  .when(first.rlike("[aeiàéèαηая]$"), FEMALE).otherwise(MALE))
        surname = F.struct(F.lit(SURNAME).alias("kind"), last.alias("word"))
        return F.when(F.size(word) > 1, F.array(F.struct(gender.alias("kind"), first.alias("word")), surname)).otherwise(F.array(surname))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), words))
