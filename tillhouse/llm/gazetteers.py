"""Small gazetteers for the PII labelers, in English, French, German and Spanish."""

# Common given names and family names.
GIVEN_NAMES = """
alice ana anna antonio carlos carmen charles claire daniel david elena elizabeth emma francisco hans
isabel james jane javier jean jennifer john jose juan julia klaus laura linda lucia luis maria marie
mary michael michel monika nicolas patricia paul pedro peter petra pierre richard robert sabine
sarah sophie stefan susan thomas ursula william wolfgang
""".split()
FAMILY_NAMES = """
anderson becker bernard brown davis doe dubois dupont durand fernandez fischer garcia gonzalez
hernandez hoffmann johnson jones laurent lefebvre lopez martin martinez meyer miller moreau müller
perez rodriguez sanchez schmidt schneider schulz smith taylor wagner weber williams wilson
""".split()

# Words indicating that a name refers to an organisation, a place or a work.
NON_PII_WORDS = """
agency association avenue bank church city college commons company corporation council county
department foundation group hospital hotel inc institute international lake licence license ltd
museum national park public republic river road school software states street the united university
""".split()

# Personal email providers.
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud laposte orange outlook protonmail web yahoo".split()
)

# Context keywords that precede each type of PII.
PII_CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail reach write".split(),
    "ip": "address client ip login visitor".split(),
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone".split(),
    "national_id": "security ssn taxpayer".split(),
    "iban": "account compte cuenta iban konto".split(),
    "birth_date": "birth birthday born dob geboren nacida nacido né née".split(),
    "address": "address adresse dirección home lives resides".split(),
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed".split(),
}

# Context keywords that precede a non-PII number, and units that follow one.
NON_PII_CONTEXT_KEYWORDS = (
    "build commit invoice isbn order release serial sku tracking version".split()
)
UNITS = "bytes dollars eur euros items kg km miles percent times units usd".split()
