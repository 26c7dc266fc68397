"""Word lists (gazetteers) used for PII tagger features and synthetic training examples."""

# Common given names and surnames from many languages.
GIVEN_NAMES = (
    """Aaliyah Abdul Adam Ahmed Aisha Akira Alejandro Alex Alexander Ali Alice Amanda
Amina Amir Amy Ana Andrea Andrew Angela Anil Anna Anthony Antonio Arjun Ayesha Barbara Ben Beatriz
Brian Camille Carlos Carmen Carol Catherine Charles Chen Chloe Chris Claire Daniel David Deepak
Diana Diego Dmitri Edward Elena Elizabeth Emeka Emily Emma Eric Eva Fatima Fernando Francesca
François Frank Gabriel George Giovanni Grace Hannah Hans Haruto Hassan Helen Henry Hiroshi Hui
Ibrahim Igor Ingrid Irina Isabel Ivan Jack Jacob James Jan Jane Jason Javier Jean Jennifer Jessica
Jin Joan João John Jonathan Jorge José Joseph Juan Julia Jun Jürgen Karen Karl Kate Kenji Kevin
Kwame Lars Laura Leila Li Linda Lisa Luca Lucas Lucy Luis Marco Margaret Maria Marie Mark Marta
Martin Mary Matthew Mehmet Mei Michael Michelle Miguel Min Mohammed Monica Nadia Nancy Natalia
Nicole Nikolai Nina Noah Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro Peter Pierre
Piotr Priya Rachel Rahul Raj Rebecca Ricardo Richard Robert Rosa Ruth Ryan Sam Samuel Sandra Sanjay
Sara Sarah Sean Sergei Simon Sofia Sophie Stefan Stephen Steven Susan Sven Tatiana Teresa Thomas Tom
Victor Wei William Xin Yan Yuki Yusuf Zainab Zoe""".split()
)
SURNAMES = (
    """Adams Adeyemi Ahmad Allen Álvarez Anderson Andersson Baker Becker Bernard Bianchi
Brown Campbell Carter Castro Chang Choi Clark Cohen Costa Davis Demir Diallo Díaz Dubois Evans
Fernández Ferrari Fischer García Gómez Gonzalez Green Gupta Hall Hansen Harris Hernandez Hill
Hoffmann Horvat Huang Hussein Ito Ivanov Ivanova Jackson Jansen Johnson Jones Kang Kaya Khan Kim
King Kobayashi Kovács Kowalski Kumar Larsen Laurent Lee Lewis Lin Liu López Martinez McDonald Mensah
Meyer Miller Mitchell Moore Moreau Müller Murphy Nakamura Nelson Nguyen Nielsen Novak O'Connor
Okafor Oliveira Park Patel Pereira Pérez Petrov Popescu Rahman Ramirez Reddy Roberts Robinson
Rodriguez Romano Rossi Sánchez Santos Sato Schmidt Schneider Scott Shah Sharma Silva Singh Smirnov
Smith Suzuki Tanaka Taylor Thompson Torres Tran Wagner Walker Wang Watanabe Weber White Williams
Wilson Wong Wright Wu Yamamoto Yang Yilmaz Young Zhao Zhou""".split()
)
# Syllables and suffixes for generating out-of-vocabulary names.
SYLLABLES = """a al ba ber bra cha cor da dan del e el fer ga gar gu ha han hol i is ja ka kel ki ko
la li lin lo ma mar me mo na ni nor o os pa per ra ri ros sa sha si sten ta ti tor u va val wa win
ya za""".split()
NAME_ENDINGS = (
    """son sen ez ski ska ov ova ich ini etti mann berg stein ley ton ford wood escu ian
oglu poulos moto kawa nen eau ier ard""".split()
)
TITLES = """Mr. Mrs. Ms. Mr Mrs Ms Miss Dr. Dr Prof. Professor Judge Officer Senator Captain Nurse
Sir Coach Aunt Uncle Herr Frau Madame Monsieur Señor Señora""".split()
GREETINGS = [
    "Dear",
    "Hi",
    "Hello",
    "Greetings",
    "Thanks,",
    "Cheers,",
    "Regards,\n",
    "Sincerely,\n",
]

# Context cues for names: roles, and verbs that take a person as subject or object.
ROLES = """assistant attorney author boss brother client colleague cousin customer daughter director
doctor driver editor employee engineer father founder friend husband landlord lawyer manager mother
neighbour owner partner patient sister son spokesperson student supervisor teacher tenant wife
witness""".split()
SUBJECT_VERBS = """added agreed answered argued asked believes called complained confirmed explained joined
laughed lives married mentioned moved noted promised recalled replied retired said says smiled spoke
studied suggested teaches testified thinks told wants works wrote""".split()
OBJECT_VERBS = """ask asked call called contact email emailed hired interviewed invited married meet met
phoned remind saw tell thank thanked told""".split()

# Words that are often capitalised but are not person names.
PLACES = (
    """Africa, America, Amsterdam, Asia, Australia, Beijing, Berlin, Boston, Brazil, Cairo,
California, Canada, Cape Town, Chicago, China, England, Europe, Florida, France, Germany, Hong Kong,
India, Italy, Japan, Las Vegas, London, Los Angeles, Madrid, Mexico, Moscow, New Delhi, New Jersey,
New York, North Carolina, Ohio, Paris, Puerto Rico, Rome, San Diego, San Francisco, Santa Fe, São
Paulo, Seattle, South Korea, Spain, Sri Lanka, Sydney, Texas, Tokyo, Toronto, United Kingdom, United
States""".replace(
        "\n", " "
    )
    .strip()
    .split(", ")
)
ENTITY_SUFFIXES = """Academy Agency Airlines Airport Association Bank Bay Board Bridge Capital Center Church
City Club College Committee Company Corp Corporation Council County Department Electric Energy Foods
Foundation Games Group Holdings Hospital Hotel Inc Industries Institute Insurance Island Journal
Labs Lake Library Ltd Media Motors Museum Network News Office Partners Press River School Services
Society Software Solutions Station Studios Systems Technologies Times University Valley""".split()
CALENDAR_WORDS = """Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April
May June July August September October November December Christmas Easter English French German
Spanish Chinese American European""".split()
NOUNS = """access account analysis applicant billing board book business care cloud colleague
community content customer data delivery design development director engineering event finance
friend guest guide health help history home hiring information language learning machine madam
management manager market marketing meeting member notice operations order payment people plan
policy price privacy product program project quality reader report research resources review sales
science security service settings shipping sir staff status subscriber summary support system team
terms training update user weather world""".split()
NOUN_ENDINGS = (
    "ing tion ment ity ness ance ics ers ts ms ds ies ure ogy ship ive ical ic".split()
)
ADJECTIVES = """advanced all annual best big blue central chief current daily digital esteemed
executive federal final first free general global golden good great happy high human important
international kind local medical modern national new northern online open personal public quarterly
red regional royal senior social southern special technical total valued western""".split()
SENTENCE_STARTERS = """A After Also Although An And As At Because Before But By Every For From He Her Here His
How However I If In It Its Last Later Many Meanwhile Most My Next No Now On Once One Our Please She
Since So Some That The Their Then There These They This To Today Tomorrow We What When Where While
Why With Yesterday You Your""".split()
# Stop words that carry no signal about neighbouring tokens.
FILLERS = """a about after again also an and are as at be because been before but by can could did
does for from had has have here if in is it its just last later more next not now of on or our over
should since so still than that the their then there this to today until was we were when which
while will with would yesterday you your""".split()

# Membership in each list is a token feature, so the model generalises across the words in a list.
WORD_CLASSES = (
    GIVEN_NAMES,
    SURNAMES,
    TITLES + GREETINGS,
    ROLES,
    SUBJECT_VERBS,
    OBJECT_VERBS,
    PLACES,
    ENTITY_SUFFIXES,
    CALENDAR_WORDS + NOUNS + ADJECTIVES,
    SENTENCE_STARTERS + FILLERS,
)
