"""First names by script and gender, and capitalised words that follow one without being a surname.

Each name is in one list only. Names that mostly begin a sentence as plain words (May, Will, Hope) are left out.
"""

_LISTS = {
    ("latin", "female"): """
        Abigail Ada Adele Adriana Agnes Agnieszka Aisha Alba Alejandra Alexandra Alice Alicia Alina Alison Allison Amanda Amber
        Amelia Amélie Amy Ana Anastasia Andrea Angela Angelika Angélique Anita Anja Anke Ann Anna Anne Annette Annie Antje Antonia
        Ashley Astrid Audrey Aurélie Ava Barbara Beate Beatrice Beatriz Becky Begoña Belén Bernadette Bertha Beth Bethany Betty
        Beverly Bianca Birgit Blanca Brenda Brigitte Britta Brittany Camila Camille Candice Carla Carmen Carol Caroline Carolyn
        Catalina Catherine Cathy Cécile Céline Chantal Charlotte Chelsea Cheryl Chiara Chloe Chloé Christina Christine Cindy
        Claire Clara Claudia Colleen Concepción Connie Consuelo Corinna Corinne Cornelia Courtney Cristina Crystal Cynthia Dagmar
        Daniela Danielle Deborah Debra Delphine Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eileen Elaine Eleanor
        Elena Elisa Elisabeth Élise Elizabeth Elke Ella Ellen Élodie Elsa Emilia Émilie Emily Emma Erika Erin Esperanza Esther
        Estelle Eugenia Eva Evelyn Fatima Fernanda Fiona Florence Frances Francesca Françoise Franziska Frieda Gabriela Gabriele
        Gabrielle Gail Geneviève Georgia Gerda Gertrud Gisela Gloria Grace Greta Guadalupe Gudrun Hanna Hannah Hannelore Harriet
        Heather Heidi Heike Helen Helena Helga Hélène Henriette Hildegard Ida Ilse Inés Inge Ingrid Irene Irina Irma Isabel Isabella
        Isabelle Jacqueline Jana Jane Janet Janice Jasmin Jasmine Jean Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Johanna
        Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Karina Karla Katarzyna Kate
        Katharina Katherine Kathleen Kathryn Kathy Katja Katrin Kayla Kelly Kerstin Kim Kimberly Kirsten Kristen Kristin Kristina
        Larissa Laura Lauren Laurence Lea Léa Leah Lena Leonie Leslie Leticia Lidia Lieselotte Linda Lisa Liselotte Lois Lola Lorena
        Loretta Lori Lorraine Louise Lucía Lucie Lucy Luisa Lydia Mabel Madeleine Madison Magdalena Małgorzata Manon Manuela Margaret
        Margarete Margarita Margot Marguerite Maria María Mariana Marianne Marie Marilyn Marina Marion Marisol Marlene Marta Martha
        Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes Mia Michaela Michelle Mildred Miriam Mónica Monica Monika
        Monique Montserrat Nadia Nadine Nancy Natalia Natalie Nathalie Nicole Nina Noelia Nora Norma Nuria Olga Olivia Pamela Paola
        Patricia Paula Paulina Pauline Peggy Petra Phyllis Pilar Priya Rachel Raquel Rebecca Regina Renate Renée Rhonda Rita Roberta
        Rocío Rosa Rosario Rose Rosemary Ruth Sabine Sabrina Sally Samantha Sandra Sandrine Sara Sarah Selma Sharon Sheila Shirley
        Sigrid Silke Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Stéphanie Sue Susan Susana Susanne
        Suzanne Svenja Sylvia Sylvie Tamara Tania Tanja Tara Teresa Thérèse Theresa Tiffany Tina Tracy Ulrike Ursula Uta Ute Valentina
        Valeria Valérie Valerie Vanessa Vera Verónica Veronica Veronika Véronique Victoria Viktoria Virginia Virginie Vivian
        Waltraud Wanda Wendy Wilhelmina Ximena Yasmin Yolanda Yvette Yvonne Zoe Zoé""",
    ("latin", "male"): """
        Aaron Adam Adolf Adrian Adrián Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alexis Alfonso Alfred
        Alfredo Ali Allen Álvaro Anders Andreas Andrés Andrew André Andrzej Ángel Anthony Antoine Anton Antonio Armando Arnaud Arne
        Arnold Arthur Arturo Axel Baptiste Barry Bastian Ben Benjamin Benoît Bernard Bernd Bernhard Björn Bob Boris Brad Bradley
        Brandon Brian Bruce Bruno Bryan Carl Carlos Carsten Cedric Cédric César Charles Chris Christian Christoph Christophe
        Christopher Claude Clemens Craig Curtis Damien Dan Daniel Darren David Dean Dennis Derek Detlef Didier Diego Dieter Dietrich
        Dirk Dominik Dominique Donald Douglas Dylan Edgar Edmund Eduardo Edward Edwin Emil Emilio Emmanuel Enrique Eric Erich Erik
        Ernst Esteban Ethan Étienne Eugen Eugene Fabian Fabien Federico Felipe Felix Félix Fernando Florian Francis Francisco Franck
        François Frank Franz Fred Frederick Frédéric Friedrich Fritz Gabriel Gary Gaston Geoffrey Georg George Georges Gérard Gerald
        Gerardo Gerd Gerhard Gilbert Gilles Giovanni Giuseppe Glenn Gonzalo Gordon Greg Gregory Grégory Guido Guillaume Guillermo
        Günter Günther Gustav Gustavo Guy Hans Harald Harold Harry Hassan Hector Héctor Heinrich Heinz Helmut Hendrik Henri Henrik
        Henry Herbert Hermann Holger Horst Howard Hubert Hugo Ian Ibrahim Ignacio Ingo Isaac Ismael Ivan Iván Jack Jackson Jacob
        Jacques Jaime Jakob James Jamie Jan Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Jimmy Joachim Joaquín
        Jochen Joe Joel Johann Johannes John Johnny Jon Jonas Jonathan Jordan Jordi Jorge Jörg José Josef Joseph Joshua Juan Jules
        Julian Julien Julio Jürgen Justin Kai Karl Keith Kenneth Kevin Klaus Konrad Konstantin Krzysztof Kurt Kyle Lars Larry Laurent
        Lawrence Lee Leo Léo Leon Leonard Leonardo Lewis Liam Logan Lorenzo Lothar Louis Luca Lucas Ludwig Luis Lukas Lutz Manfred
        Manuel Marc Marcel Marco Marcos Marcus Mariano Mario Mark Markus Martin Martín Marvin Mateo Mathieu Matt Matteo Matthew
        Matthias Maurice Max Maximilian Michael Michał Michel Miguel Mike Mohamed Mohammed Moritz Muhammad Nathan Neil Nicholas
        Nicolas Nicolás Niklas Nikolaus Nils Noah Norbert Norman Oliver Olivier Omar Oscar Óscar Oskar Otto Pablo Pascal Patrice
        Patrick Paul Pedro Peter Phil Philip Philipp Philippe Phillip Pierre Piotr Quentin Rafael Rainer Ralf Ralph Ramón Randy Raúl
        Raymond Reinhard René Ricardo Richard Rick Robert Roberto Robin Rodrigo Roger Roland Rolf Romain Roman Ronald Roy Rubén Rudolf
        Rudy Russell Ryan Salvador Sam Samuel Santiago Scott Sean Sebastian Sébastien Sergio Seth Shane Siegfried Simon Stanisław
        Stefan Stephan Stéphane Stephen Steve Steven Stuart Sven Ted Terry Theo Theodor Theodore Thibault Thierry Thomas Thorsten Tim
        Timothy Tobias Todd Tom Tomás Tony Torsten Travis Tyler Udo Ulrich Uwe Valentin Victor Víctor Viktor Vincent Volker Walter
        Wayne Werner Wilhelm William Willy Wolfgang Xavier Yann Yves Zachary""",
    ("cyrillic", "female"): """
        Александра Алёна Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина
        Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса
        Лидия Лилия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана
        София Софья Таисия Тамара Татьяна Ульяна Юлия Яна""",
    ("cyrillic", "male"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Всеволод Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Иосиф
        Кирилл Константин Лев Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав
        Степан Тарас Тимофей Тимур Фёдор Филипп Эдуард Юрий Яков Ярослав""",
}
FIRST_NAMES = {key: names.split() for key, names in _LISTS.items()}

NO_SURNAMES = """
    A An And Are As At But By For From Had Has He Her His How If In Is It Its My No Not Of On Or Our She So That The Their Then There
    They This To Was We Were What When Where Which Who Why With You Your
    Aber Als Am An Auf Aus Bei Das Dem Den Der Des Die Ein Eine Er Es Für Ich Ihr Im Ist Mit Nach Sie Und Von Vor War Wir Zu Zum Zur
    Au Aux Avec Ce Ces Dans De Des Du Elle En Est Et Il Ils La Le Les Mais Nous Ou Par Pas Pour Qui Sa Ses Son Sur Un Une Vous
    Al Como Con Del El Ella En Es Esta Este Las Lo Los Más Pero Por Que Se Sin Su Sus Un Una Y
    А Без Был Была В Во Вы Да Для До Его Если Её За И Из Или Как Мы На Не Но О Об Он Она Они От По При С Со Так То У Что Это Я""".split()
