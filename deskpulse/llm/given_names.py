"""Common given names in Latin and Cyrillic script, by script and gender.

Names that are more often other words, such as Will, Mark, Rose or May, are left out.
"""

GIVEN_NAMES: tuple[tuple[str, ...], ...] = tuple(tuple(dict.fromkeys(names.split())) for names in (
    """Aaron Abdul Abdullah Abraham Adam Adrian Ahmad Ahmed Ahmet Akira Alan Albert Alberto Alejandro Alessandro Alexander Alexandre Alfred
    Ali Álvaro Amir Amit Anders Andreas Andrés Andrew Andrzej Anil Anthony Antoine António Antonio Arjun Arthur Arturo Ashok Axel Ben Benjamin
    Bernard Bernd Björn Brandon Brian Bruno Bryan Burak Carl Carlos Charles Christoph Christophe Christopher Claudio Craig Cristian Damien
    Daniel Daniele David Deepak Dennis Diego Dieter Dietrich Dimitri Dirk Dmitry Dominik Donald Douglas Edward Eduardo Emil Emmanuel Emre Enrico
    Enrique Eric Erik Étienne Fabian Fabio Farid Felipe Felix Fernando Filip Florian Francesco Francisco François Franz Frédéric Friedrich
    Gabriel Gary Georg George Gerald Gerhard Giovanni Giuseppe Gonzalo Gregory Guillaume Günter Gustav Guy Hamid Hans Harald Harold Hassan Heinrich
    Heinz Helmut Henri Henrik Henry Herbert Hiroshi Hugo Hussein Ian Ibrahim Igor Ignacio Isaac Ismail Ivan Jack Jacob Jacques Jakob Jakub James
    Jamal Jan Jason Javier Jean Jeffrey Jens Jérôme Jeremy Jesús Jin Joachim João Joel Johan Johann Johannes John Jonas Jonathan Jörg Jorge José
    Joseph Joshua Juan Jürgen Julien Justin Karim Karl Kenji Kenneth Kevin Khalid Klaus Krzysztof Kumar Kurt Kwame Kyle Lars Laurent Lawrence
    Leonardo Liam Louis Luca Lucas Luis Luiz Lukas Maciej Magnus Mahmoud Manfred Manuel Marcel Marcin Marco Marcos Marek Mario Markus Martin Mateusz
    Mathieu Matteo Matthew Matthias Maurice Mehmet Michael Michał Michel Miguel Mikael Mohamed Mohammad Mohammed Muhammad Mustafa Nathan Nicholas
    Nicolas Niels Nikhil Nikolai Nikos Noah Norbert Olaf Oliver Olivier Omar Oscar Osman Otto Pablo Paolo Pascal Patrick Paul Paulo Pavel Pedro
    Peter Philip Philipp Philippe Pierre Piotr Pradeep Rafael Rahul Rainer Raj Rajesh Ralf Ramón Raúl Ravi Raymond Reinhard René Ricardo Richard
    Robert Roberto Rodrigo Roger Roland Ronald Ryan Salvatore Samuel Sanjay Santiago Scott Sebastian Sébastien Sergei Sergio Simon Stefan Stefano
    Stephen Steven Sunil Suresh Sven Takashi Tariq Thierry Thomas Timothy Tobias Tomasz Torsten Tyler Ulrich Uwe Vijay Vikram Vincent Vladimir
    Walter Wei Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary""",
    """Abigail Agnieszka Aisha Alejandra Alexandra Alice Alicia Allison Amanda Amélie Amelie Amina Amy Ana Andrea Angela Angelika Anita Anja Anjali
    Anke Ann Anna Anne Annette Antje Ayşe Barbara Beatrice Beatriz Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cécile
    Céline Chantal Charlotte Chiara Christina Christine Cindy Claire Clara Claudia Concepción Cristina Cynthia Deborah Debra Denise Diana Diane Dolores
    Donna Dorothy Elena Elif Elisabeth Élodie Elizabeth Ella Ellen Emily Emma Erika Esther Eva Ewa Fatima Fatma Fernanda Francesca Françoise
    Gabriela Gabriele Gisela Giulia Gloria Greta Guadalupe Hannah Heather Heidi Heike Helen Helena Hélène Helga Ingrid Irene Irina Isabel Isabella
    Isabelle Jacqueline Jane Janet Janice Jennifer Jessica Joan Joanna Johanna Joyce Judith Julia Julie Jutta Karen Karin Katarzyna Katharina
    Katherine Kathleen Katja Kavita Kelly Kimberly Kerstin Khadija Kristin Laura Lauren Layla Leila Léa Lena Linda Lisa Lucia Lucía Luisa Lucie
    Magdalena Małgorzata Manon Margaret Margarita Maria María Marie Marina Marion Marta Martha Martina Mary Mathilde Megan Mei Melanie Melissa Mia
    Michelle Monica Monika Monique Nadia Nadine Nancy Natalia Natalie Nathalie Neha Nicole Nina Noor Nora Olga Olivia Pamela Patricia Paula Petra
    Pilar Pooja Priya Rachel Raquel Rebecca Regina Renate Rita Rosa Ruth Sabine Sakura Samantha Sandra Sara Sarah Sharon Shirley Silvia Simone Sofia
    Sofía Sonja Sophia Sophie Stephanie Susan Susanne Svetlana Sylvie Tanja Tatiana Teresa Theresa Ursula Ute Valentina Valérie Vanessa Vera
    Verónica Véronique Virginie Xiomara Yasmin Yolanda Yuki Yvonne Zainab Zeynep Zofia""",
    """Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
    Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман
    Руслан Семён Сергей Станислав Степан Тимур Фёдор Юрий Ярослав""",
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения Екатерина Елена Елизавета Зинаида Инна
    Ирина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Раиса Светлана Софья Тамара Татьяна Ульяна
    Юлия Яна"""))
