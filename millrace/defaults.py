"""Default term and keyword lists, used when the caller does not supply any."""

# Programming languages to match in articles and question tags. A term's index is used as its
# clustering coordinate and as the tie-breaker in rankings.
TERMS = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)

# Keywords that identify posts about each of two product families.
FIRST_KEYWORDS = ("android", "Android", "galaxy", "Galaxy", "nexus", "Nexus")
SECOND_KEYWORDS = ("ios", "iOS", "iphone", "iPhone", "ipad", "iPad")
KEYWORDS = FIRST_KEYWORDS + SECOND_KEYWORDS
