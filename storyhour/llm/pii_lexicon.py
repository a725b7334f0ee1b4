"""Titles, names and alphabets used to detect person names and generate surrogates."""

from __future__ import annotations

from typing import NamedTuple

# Honorifics in English, French, German, Spanish, Russian and Greek.
FEMALE_TITLES = (
    "Mrs Ms Miss Mme Mlle Madame Frau Sra Srta Señora Госпожа госпожа г-жа Κυρία κυρία"
)
MALE_TITLES = "Mr Sir Monsieur Herr Herrn Sr Señor Господин господин г-н Κύριος κύριος"
OTHER_TITLES = "Dr Prof Professor Mx"


class NameLexicon(NamedTuple):
    """Common names for one script, plus the letters used to generate synthetic names.

    A family name that matches ``feminine_ending`` gets its surrogate from ``feminine_family``.
    """

    script: str
    female: str
    male: str
    family: str
    feminine_ending: str
    feminine_family: str
    consonants: str
    vowels: str


NAME_LEXICONS = (
    NameLexicon(
        "Latin",
        female="Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Isabel"
        " Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie Mary Monika Olivia"
        " Patricia Priya Sarah Sofia Sophie Susan Ursula",
        male="Ahmed Antonio Carlos Charles Daniel David Diego Francisco George Hans Jacques James"
        " Javier John José Joseph Juan Klaus Louis Lukas Manuel Matthew Michael Mohammed Paul Peter"
        " Pierre Richard Robert Stefan Thomas William Wolfgang",
        family="Becker Bernard Brown Davis Dubois Fischer Garcia Johnson Jones Lopez Martin Meyer"
        " Miller Moreau Patel Rossi Sanchez Schmidt Silva Smith Taylor Weber Williams Wilson",
        feminine_ending="(?:ova|ová|eva|ska)$",
        feminine_family="Ivanova Kowalska Novakova Petrova",
        consonants="bdfgklmnprstvz",
        vowels="aeiou",
    ),
    NameLexicon(
        "Cyrillic",
        female="Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        family="Волков Иванов Козлов Кузнецов Морозов Петров Попов Смирнов Соколов",
        feminine_ending="(?:ва|на|ая)$",
        feminine_family="Волкова Иванова Козлова Кузнецова Морозова Петрова Попова Смирнова",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    NameLexicon(
        "Greek",
        female="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male="Γεώργιος Γιάννης Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
        family="Βλάχος Καραγιάννης Μακρής Νικολαΐδης Παπαδάκης Παπαδόπουλος",
        feminine_ending="[^ς]$",
        feminine_family="Βλάχου Καραγιάννη Μακρή Νικολαΐδου Παπαδάκη Παπαδοπούλου",
        consonants="βγδζθκλμνπρστ",
        vowels="αειο",
    ),
)

# Maps each regex character class to its replacement alphabet.
ALPHABETS = {
    r"\p{Nd}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
