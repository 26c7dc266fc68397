"""Handwritten sentences, independent of the tagger's templates, with person names in brackets.

All people and events are fictional test data.
"""

SENTENCES = """
The lease was countersigned on Friday by [Theodora Vance] and returned to Brightwater Realty.
Could you forward the spreadsheet to [Kofi Boateng] before the Budget Committee meets?
[Marguerite Lindqvist] has run the bakery on the corner for almost thirty years.
Nobody at Redwood Logistics could explain why the parcel went to Lisbon.
Our plumber, [Dwayne Fontaine], came round twice and still could not find the leak.
According to [Anjali Venkataraman], the river has not been this low since 1976.
Tickets for the Spring Jazz Festival go on sale at noon.
I spent the afternoon with [Tomasz Wisniewski] going through old photographs.
If the problem persists, write to Technical Assistance or open the Control Panel.
Police arrested [Gerald Whitaker], 54, outside a pub in Leeds.
The prize for best short film went to [Noor Haddad].
Shares of Pacific Steel fell sharply after the announcement.
[Emily Thornton] and [Rashid Malik] will share the night shift next week.
We flew from Nairobi to Istanbul and then took a train.
The ward sister paged Dr. [Okonkwo] at four in the morning.
Good morning [Henrik], the figures you wanted are attached.
The Supreme Court declined to hear the appeal.
Her grandfather [Isaac Feldman] opened the first shop in Antwerp.
Install Visual Studio and restart the computer.
"It was chaos," said [Luciana Barros], who lives across the street.
The minutes were taken by [Colin McAllister].
Volunteers from the Red Cross handed out blankets.
My niece [Yara] starts school in September.
The manuscript reached [Philippa Grant] three weeks late.
Read the Frequently Asked Questions before opening a ticket.
Goalkeeper [Mateo Rinaldi] saved two penalties against Dynamo Zagreb.
An invoice from Northern Gas arrived on Tuesday.
Mrs. [Abernathy] keeps bees behind the chapel.
You can reach [Daniel Oyelaran] on extension 214.
The Mountain Rescue Team was called out twice on Sunday.
It was [Hana Kobayashi] who first noticed the error.
The new terminal at Heathrow opened in March.
Yours faithfully, [Beatrice Holloway]
Payroll has moved to the third floor, next to Legal Affairs.
The defence called [Viktor Halloran] as its last witness.
Photo: [Sunita Rao] for the Evening Herald
A storm closed the Golden Gate Bridge for six hours.
[Oscar Delgado] told reporters that he would not resign.
We thank [Mireille Dupont] and [Jun Takahashi] for comments on a draft.
The Board of Trustees approved the Capital Plan.
Last winter [Peter Ashworth] broke his ankle skiing in Austria.
Orders placed after Thanksgiving ship within five days.
The flat belongs to a retired dentist named [Agnieszka Zielinska].
Open Google Maps and search for the nearest pharmacy.
Hey [Josh], are we still on for lunch?
Inspector [Moira Kendrick] examined the window frame.
The recipe comes from a village near Lake Como.
Please give my regards to [Samir] and the children.
Students in Applied Mathematics must take two seminars.
The complaint names [Robert Castellano] as the supervisor on duty.
Granite Insurance denied the claim within a week.
When [Nkechi Obi] arrived, the meeting had already ended.
Temperatures in Buenos Aires reached forty degrees.
The violin solo was played by [Anneliese Brandt].
Returns are handled by the Fulfilment Centre in Derby.
I have copied [Laura Pennington], our accountant.
The library will be closed on New Year's Day.
Councillor [Devon Marsh] proposed the motion, and [Marsh] later withdrew it.
Researchers at Kyoto University published the results in Nature.
The parcel was left with your neighbour, [Tariq Aziz].
""".strip().split("\n")
